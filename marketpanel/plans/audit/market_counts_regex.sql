-- UK and other tickers by the loose pattern.
-- uses: ingest_summary
SELECT n_uk_loose AS n_uk, n_other_loose AS n_other FROM ingest_summary
