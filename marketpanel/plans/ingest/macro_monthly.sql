-- Every series on one monthly grid.
-- uses: macro_file_values
WITH newest AS (
    SELECT * FROM macro_file_values WHERE is_newest
), grid AS (
    SELECT series_id, unnest(generate_series(
        date_trunc('month', min(date)), (SELECT max(date) FROM newest), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM newest GROUP BY series_id
)
SELECT g.series_id, g.month, arg_max(v.value, v.date) AS value, max(v.date) AS value_date,
       count(*) FILTER (v.date >= g.month) AS n_obs
FROM grid g
LEFT JOIN newest v
       ON v.series_id = g.series_id AND v.date <= last_day(g.month) AND v.value IS NOT NULL
GROUP BY g.series_id, g.month
