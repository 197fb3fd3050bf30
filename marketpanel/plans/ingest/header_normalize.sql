-- The column names of each macro download.
-- uses: macro_layouts
SELECT file_id, (generate_subscripts(header, 1) - 1)::INTEGER AS position, unnest(header) AS name
FROM macro_layouts
