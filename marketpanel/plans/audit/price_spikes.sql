-- Closes more than a factor of two from their local median.
-- uses: daily_bars
SELECT ticker, date, close, median(close) OVER w AS local_median, close / local_median AS ratio,
       CASE WHEN close > local_median THEN 'high' ELSE 'low' END AS direction
FROM daily_bars WHERE close IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY close > 2 * local_median OR close < local_median / 2
