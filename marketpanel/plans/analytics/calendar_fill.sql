-- Prices on the shared calendar.
-- uses: daily_bars
WITH prices AS (
    SELECT * FROM daily_bars WHERE close IS NOT NULL
), grid AS (
    SELECT ticker, date
    FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM prices GROUP BY ALL)
    JOIN (SELECT DISTINCT date FROM prices) ON date BETWEEN first_date AND last_date
)
SELECT g.ticker, g.date, last_value(p.close IGNORE NULLS) OVER w AS close,
       max(p.date) OVER w AS price_date, if(p.date IS NULL, 0, volume) AS volume
FROM grid g LEFT JOIN prices p ON p.ticker = g.ticker AND p.date = g.date
WINDOW w AS (PARTITION BY g.ticker ORDER BY g.date)
