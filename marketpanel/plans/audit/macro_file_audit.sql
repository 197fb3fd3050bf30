-- Every macro download's verdict and coverage.
-- uses: macro_lines, macro_observations, macro_file_values
WITH coverage AS (
    SELECT file_id, count(*) AS n_lines, count(*) - count(value) AS n_missing,
           count(DISTINCT date) AS n_dates, min(date) AS first_date, max(date) AS last_date
    FROM macro_observations GROUP BY file_id
)
SELECT file_id, series_id,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN width IS NULL THEN 'empty'
            WHEN width = 1 THEN 'no_value_column'
            WHEN n_lines IS NULL THEN 'bad_date'
            ELSE 'accepted' END AS status,
       n_lines, n_missing, n_dates, first_date, last_date,
       file_id IN (SELECT file_id FROM macro_file_values WHERE is_newest) AS is_current
FROM macro_files
LEFT JOIN (SELECT DISTINCT file_id, width FROM macro_lines) USING (file_id)
LEFT JOIN coverage USING (file_id)
