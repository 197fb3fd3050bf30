-- The sector that the rules give each ticker.
SELECT ticker, first(sector ORDER BY priority, sector) AS override
FROM sector_overrides GROUP BY ticker
