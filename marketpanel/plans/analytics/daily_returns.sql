-- Each price's return since the one before.
-- uses: daily_bars
SELECT ticker, date, lag(date) OVER w AS prev_date, close / lag(close) OVER w - 1 AS ret
FROM daily_bars WHERE close IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY prev_date IS NOT NULL
