-- The weighted variance in closed form, which stays within a double for some forty years of days.
-- uses: daily_returns
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM daily_returns
)
SELECT ticker, date,
       sqrt(252 * pow(0.94, n) * sum(if(n = 1, 1, 0.06) * ret * ret / pow(0.94, n)) OVER w)
           AS volatility
FROM numbered
WINDOW w AS (PARTITION BY ticker ORDER BY date)
