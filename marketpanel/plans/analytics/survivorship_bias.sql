-- Monthly returns of long-lived tickers and of the others.
-- uses: daily_bars, monthly_returns
WITH tickers AS (
    SELECT ticker, count(*) FILTER (year(date) BETWEEN 2016 AND 2025) >= 2300 AS survivor
    FROM daily_bars GROUP BY ticker
)
SELECT month, count(*) FILTER (survivor) AS n_survivors, count(*) FILTER (NOT survivor) AS n_others,
       avg(ret) FILTER (survivor) AS mean_survivors, avg(ret) FILTER (NOT survivor) AS mean_others,
       avg(ret) AS mean_all
FROM monthly_returns JOIN tickers USING (ticker)
WHERE ret IS NOT NULL GROUP BY month
