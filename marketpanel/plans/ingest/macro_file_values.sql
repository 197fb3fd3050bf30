-- One value per accepted file and date, and whether the file is its series' newest.
-- uses: macro_observations
SELECT file_id, o.series_id, fetched_at, date, value,
       rank() OVER (PARTITION BY o.series_id ORDER BY fetched_at DESC, file_id DESC) = 1
           AS is_newest
FROM macro_observations o JOIN macro_files USING (file_id)
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, date)
