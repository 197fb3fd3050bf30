-- Why listed symbols are not in the panel.
-- uses: period_bars, profile_fields, ingest_panel
WITH skipped AS (
    SELECT DISTINCT ticker, (SELECT count(*) FROM period_bars b WHERE b.ticker = l.ticker) AS n_bars
    FROM ticker_list l ANTI JOIN ingest_panel USING (ticker)
    WHERE ticker IS NOT NULL
)
SELECT ticker,
       CASE WHEN n_bars = 0 THEN 'no_bars'
            WHEN ticker NOT IN (SELECT ticker FROM instrument_profiles) THEN 'no_profile'
            WHEN ticker NOT IN (SELECT ticker FROM profile_fields) THEN 'profile_failed'
            ELSE 'no_macro' END AS reason,
       n_bars
FROM skipped
