-- Size weights, capping the fewest largest assets that leave the next one within the cap.
-- uses: universe_monthly
WITH sized AS (
    SELECT month, ticker, aum, greatest(0.05, 1.5 / count(*) OVER (PARTITION BY month)) AS cap,
           row_number() OVER w - 1 AS n_larger,
           (1 - n_larger * cap) / sum(aum) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
               AS rate
    FROM universe_monthly WHERE aum > 0
    WINDOW w AS (PARTITION BY month ORDER BY aum DESC, ticker)
)
SELECT month, ticker, aum,
       least(cap, aum * arg_min(rate, n_larger) FILTER (rate * aum <= cap) OVER w) AS weight
FROM sized
WINDOW w AS (PARTITION BY month)
