-- Volume over each bar's last 90 days.
-- uses: daily_bars
SELECT ticker, date, count(volume) OVER w AS n_volumes, avg(volume) OVER w AS avg_volume,
       median(volume::DOUBLE) OVER w AS median_volume, (avg_volume >= 250000) IS TRUE AS liquid
FROM daily_bars
WINDOW w AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 89 DAYS PRECEDING)
