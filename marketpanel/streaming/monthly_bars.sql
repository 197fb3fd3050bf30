-- Monthly bars of the current daily bars.
-- uses: daily_bars
SELECT ticker, date_trunc('month', date)::DATE AS month, count(*) AS n_days,
       arg_min(close, date) AS first_close, max(close) AS high_close, min(close) AS low_close,
       arg_max(close, date) AS last_close, avg(volume) AS avg_volume
FROM daily_bars WHERE close IS NOT NULL GROUP BY ALL
