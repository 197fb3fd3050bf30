-- What each override rule does.
-- uses: ingest_panel
WITH rules AS (
    SELECT ticker, sector, priority, count(*) AS n_copies,
           rank() OVER (PARTITION BY ticker ORDER BY priority, sector) AS place
    FROM sector_overrides GROUP BY ticker, sector, priority
), feed AS (
    SELECT ticker, sector AS feed_sector, count(*) AS n_rows FROM ingest_panel GROUP BY ALL
)
SELECT ticker, sector, priority, n_copies, feed_sector,
       CASE WHEN n_rows IS NULL THEN 'no_ticker'
            WHEN place > 1 THEN 'shadowed'
            WHEN feed_sector = sector THEN 'redundant'
            WHEN feed_sector IS NULL OR feed_sector = 'Unknown' THEN 'fills'
            ELSE 'replaces' END AS status,
       CASE WHEN status IN ('fills', 'replaces') THEN n_rows ELSE 0 END AS n_rows_changed
FROM rules LEFT JOIN feed USING (ticker)
