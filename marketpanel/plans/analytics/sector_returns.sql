-- Equal-weighted indices per market and sector.
-- uses: monthly_returns, ticker_metrics
WITH means AS (
    SELECT market, sector, month, count(*) AS n_tickers, avg(ret) AS ret
    FROM monthly_returns JOIN ticker_metrics USING (ticker)
    WHERE ret IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * product(1 + ret) OVER (PARTITION BY market, sector ORDER BY month) AS index_level
FROM means
