-- Every bar with the profile and macro figures downloaded before its day.
-- uses: daily_bars, profile_snapshots, macro_file_values
WITH readings AS (
    SELECT series_id, fetched_at, arg_max(value, date) FILTER (value IS NOT NULL) AS value
    FROM macro_file_values
    GROUP BY series_id, fetched_at, file_id
    QUALIFY file_id = max(file_id) OVER (PARTITION BY series_id, fetched_at)
), bars AS (
    SELECT *, timezone('UTC', date::TIMESTAMP) AS dawn FROM daily_bars
)
SELECT date, b.ticker, sector, close AS adj_close, volume, div_yield, aum,
       us.value AS us_inflation_exp, uk.value AS uk_cpi
FROM bars b
ASOF LEFT JOIN profile_snapshots p ON p.ticker = b.ticker AND dawn > p.fetched_at
ASOF LEFT JOIN (FROM readings WHERE series_id = 'T10YIE') us ON dawn > us.fetched_at
ASOF LEFT JOIN (FROM readings WHERE series_id = 'GBRCPIALLMINMEI') uk ON dawn > uk.fetched_at
