-- The bars of all downloads.
-- uses: bar_file_lines
SELECT * EXCLUDE (stamp) FROM bar_file_lines
