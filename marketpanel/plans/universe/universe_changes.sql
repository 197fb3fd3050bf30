-- Entries, exits and moves at each rebalance.
-- uses: universe_monthly
WITH earlier AS (
    SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM universe_monthly
)
SELECT month, ticker,
       CASE WHEN e.sector IS NULL THEN 'enter' WHEN n.sector IS NULL THEN 'exit' ELSE 'move' END
           AS change,
       e.sector AS old_sector, e.sector_rank AS old_rank,
       n.sector AS new_sector, n.sector_rank AS new_rank
FROM earlier e FULL JOIN universe_monthly n USING (month, ticker)
WHERE e.sector IS DISTINCT FROM n.sector AND month BETWEEN DATE '2016-02-01' AND DATE '2025-12-01'
