-- The spellings of values in the macro downloads.
-- uses: macro_lines
SELECT value_text, count(*) AS n_lines, value FROM macro_lines GROUP BY ALL
