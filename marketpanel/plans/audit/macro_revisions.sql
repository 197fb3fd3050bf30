-- The observations that changed between downloads.
-- uses: macro_file_values
WITH histories AS (
    SELECT series_id, date, list(value ORDER BY fetched_at, file_id) AS seen
    FROM macro_file_values GROUP BY series_id, date
), counted AS (
    SELECT series_id, date, len(seen) AS n_files,
           len([i FOR i IN range(1, len(seen)) IF seen[i] IS DISTINCT FROM seen[i + 1]])
               AS n_changes,
           seen[1] AS first_value, seen[-1] AS last_value
    FROM histories
)
SELECT * FROM counted WHERE n_changes > 0
