-- The selection at each month end by size in dollars, with its capped size weights.
-- uses: dollar_candidates, dollar_closes
WITH ranked AS (
    SELECT month, ticker, market, sector, aum_usd,
           row_number() OVER (PARTITION BY month, sector, is_uk
                              ORDER BY aum_usd DESC NULLS LAST, ticker)::INTEGER AS sector_rank
    FROM dollar_candidates
    WHERE n_days >= 252
      AND (sector = 'ETF'
           OR (aum_usd >= if(is_uk, 3500000000, 15000000000) AND avg_volume >= 250000))
), selected AS (
    SELECT ranked.* FROM ranked JOIN sector_quotas USING (market, sector) WHERE sector_rank <= quota
), sized AS (
    SELECT month, ticker, aum_usd, greatest(0.05, 1.5 / count(*) OVER (PARTITION BY month)) AS cap,
           row_number() OVER w - 1 AS n_larger,
           (1 - n_larger * cap)
               / sum(aum_usd) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS scale
    FROM selected WHERE aum_usd > 0
    WINDOW w AS (PARTITION BY month ORDER BY aum_usd DESC, ticker)
), weighed AS (
    SELECT month, ticker,
           least(cap, aum_usd * arg_min(scale, n_larger) FILTER (scale * aum_usd <= cap) OVER w)
               AS weight
    FROM sized
    WINDOW w AS (PARTITION BY month)
)
SELECT month, ticker, market, sector, aum_usd, close_usd, sector_rank, coalesce(weight, 0) AS weight
FROM selected LEFT JOIN weighed USING (month, ticker) LEFT JOIN dollar_closes USING (month, ticker)
