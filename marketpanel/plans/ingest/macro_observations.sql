-- The data lines of the accepted macro downloads.
-- uses: macro_lines
SELECT file_id, series_id, line_no, date, value
FROM macro_lines
WHERE width > 1 AND file_id NOT IN (SELECT file_id FROM macro_lines WHERE date IS NULL)
