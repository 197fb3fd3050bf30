-- Every macro line's day as written.
-- uses: macro_lines
SELECT file_id, line_no, date_text, date FROM macro_lines
