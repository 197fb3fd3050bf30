-- Month-end closes and returns.
-- uses: daily_bars
WITH months AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, count(*) AS n_days,
           max(date) AS last_date, arg_max(close, date) AS close
    FROM daily_bars WHERE close IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.close / b.close - 1 AS ret
FROM months m LEFT JOIN months b ON b.ticker = m.ticker AND b.month = m.month - INTERVAL 1 MONTH
