-- Each delivery of a listed ticker once, with its profile and macro values.
-- uses: profile_fields, winning_overrides, macro_carried
WITH deliveries AS (
    SELECT DISTINCT *, timezone(exchange_tz, ts)::DATE AS date
    FROM price_bars SEMI JOIN ticker_list USING (ticker)
)
SELECT d.ticker, ts, d.fetched_at, d.date, coalesce(override, sector) AS sector,
       CASE WHEN isfinite(close) THEN close END AS adj_close, volume, div_yield, aum,
       us_inflation_exp, uk_cpi
FROM deliveries d
JOIN profile_fields f ON f.ticker = d.ticker
LEFT JOIN winning_overrides o ON o.ticker = d.ticker
ASOF LEFT JOIN macro_carried m ON d.date >= m.date
WHERE d.date >= DATE '2016-01-01'
