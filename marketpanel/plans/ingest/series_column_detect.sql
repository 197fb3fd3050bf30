-- The date and value columns of each macro download.
-- uses: macro_layouts
SELECT file_id, series_id, header[date_at] AS date_column,
       header[if(date_at = 1, 2, 1)] AS value_column
FROM macro_layouts
