-- The keys that each year's profiles carry.
-- uses: usable_profiles
WITH dated AS (
    SELECT *, year(timezone('UTC', fetched_at))::INTEGER AS year,
           count(*) OVER (PARTITION BY year) AS n_profiles
    FROM usable_profiles
), members AS (
    SELECT year, n_profiles, ticker, fetched_at, e.key AS key_name, arg_max(e.type, e.id) AS kind
    FROM dated, json_each(info) e GROUP BY ALL
)
SELECT year, key_name, n_profiles, count(*) AS n_present, count(*) FILTER (kind = 'NULL') AS n_null,
       count(DISTINCT ticker) AS n_tickers
FROM members GROUP BY ALL
