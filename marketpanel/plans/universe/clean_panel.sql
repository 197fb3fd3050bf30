-- The panel with corrected sectors.
-- uses: ingest_panel, winning_overrides
SELECT p.* REPLACE (coalesce(override, sector) AS sector)
FROM ingest_panel p LEFT JOIN winning_overrides USING (ticker)
