-- Runs of five or more equal closes.
-- uses: daily_bars
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM daily_bars WHERE close IS NOT NULL
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, close, count(*) AS n_days,
       count(*) FILTER (volume > 0) AS n_traded
FROM runs GROUP BY ticker, close, run HAVING count(*) >= 5
