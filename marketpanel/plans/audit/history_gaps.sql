-- The holes in each price history, in its market's trading days.
-- uses: daily_bars
WITH prices AS (
    SELECT ticker, date,
           CASE WHEN right(ticker, 2) IN ('.L', '.l') THEN 'UK' ELSE 'US' END AS market,
           dense_rank() OVER (PARTITION BY market ORDER BY date) AS day_no
    FROM daily_bars WHERE close IS NOT NULL
)
SELECT ticker, market, date AS last_before, lead(date) OVER w AS first_after,
       lead(day_no) OVER w - day_no - 1 AS n_missing
FROM prices
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY n_missing > 0
