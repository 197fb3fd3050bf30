-- The spellings of dates in the macro downloads.
-- uses: macro_lines
SELECT date_text, count(*) AS n_lines, date FROM macro_lines GROUP BY ALL
