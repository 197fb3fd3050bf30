-- The effects of sector weights and of the assets chosen, against all candidates held by size.
-- uses: dollar_candidates, universe_in_dollars, monthly_returns, pound_rates
WITH held AS (
    SELECT (month + INTERVAL 1 MONTH)::DATE AS month, ticker, c.market, c.sector, is_uk, rate,
           coalesce(weight, 0) AS share,
           c.aum_usd / sum(c.aum_usd) OVER (PARTITION BY c.month) AS base_share
    FROM dollar_candidates c LEFT JOIN universe_in_dollars USING (month, ticker)
    WHERE c.aum_usd > 0
    QUALIFY sum(weight) OVER (PARTITION BY c.month) > 0
), earnings AS (
    SELECT held.*, (1 + coalesce(ret, 0)) * if(is_uk, pound / rate, 1) - 1 AS earned
    FROM held
    LEFT JOIN monthly_returns USING (month, ticker)
    ASOF LEFT JOIN pound_rates ON last_day(month) >= date
), sectors AS (
    SELECT month, market, sector, sum(share) AS weight, sum(base_share) AS base_weight,
           sum(share * earned) / nullif(weight, 0) AS ret,
           sum(base_share * earned) / base_weight AS base_ret
    FROM earnings GROUP BY month, market, sector
), effects AS (
    SELECT *,
           (weight - base_weight)
               * (base_ret - sum(base_weight * base_ret) OVER (PARTITION BY month)) AS allocation,
           coalesce(weight * (ret - base_ret), 0) AS selection
    FROM sectors
)
SELECT * REPLACE (if(abs(ret) <= 1e-12, 0, ret) AS ret,
                  if(abs(base_ret) <= 1e-12, 0, base_ret) AS base_ret,
                  if(abs(allocation) <= 1e-12, 0, allocation) AS allocation,
                  if(abs(selection) <= 1e-12, 0, selection) AS selection)
FROM effects
