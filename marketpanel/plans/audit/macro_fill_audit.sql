-- Where each ticker's macro values came from.
-- uses: ingest_panel, fill_sources, macro_carried
WITH compared AS (
    SELECT p.*, s.* EXCLUDE (ticker, date), m.us_inflation_exp AS us_latest, m.uk_cpi AS uk_latest
    FROM ingest_panel p
    JOIN fill_sources s ON s.ticker = p.ticker AND s.date = p.date
    ASOF LEFT JOIN macro_carried m ON p.date >= m.date
), long AS (
    SELECT ticker, date, 'us_inflation_exp' AS series, us_before AS earlier,
           us_inflation_exp AS value, us_latest AS latest
    FROM compared
    UNION ALL
    SELECT ticker, date, 'uk_cpi', uk_before, uk_cpi, uk_latest FROM compared
)
SELECT ticker, series,
       count(*) FILTER (earlier = date) AS n_exact,
       count(*) FILTER (earlier < date) AS n_forward,
       count(value) FILTER (earlier IS NULL) AS n_backward,
       count(*) - count(value) AS n_null,
       count(*) FILTER (value IS DISTINCT FROM latest) AS n_off,
       nullif(max(date - earlier), 0)::INTEGER AS max_age_days
FROM long GROUP BY ticker, series
