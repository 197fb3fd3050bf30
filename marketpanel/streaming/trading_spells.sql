-- Each ticker's stretches without a pause of more than 132 hours.
WITH instants AS (
    SELECT ticker, ts, count(*) AS n_rows,
           epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ticker ORDER BY ts)) AS pause
    FROM price_bars GROUP BY ticker, ts
), numbered AS (
    SELECT *, count(*) FILTER (pause > 132 * 3600000000) OVER (PARTITION BY ticker ORDER BY ts)
           AS spell
    FROM instants
)
SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts, sum(n_rows)::BIGINT AS n_rows
FROM numbered GROUP BY ticker, spell
