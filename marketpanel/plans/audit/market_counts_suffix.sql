-- UK and other tickers by their suffix.
-- uses: ingest_summary
SELECT n_uk, n_other FROM ingest_summary
