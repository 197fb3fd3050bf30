-- The load's control totals.
-- uses: filled_rows, ingest_panel
SELECT (SELECT count(*) FROM ticker_list) AS n_listed,
       (SELECT count(*) FROM filled_rows SEMI JOIN ticker_list USING (ticker)) AS n_price_rows,
       count(*) AS n_rows,
       count(DISTINCT ticker) AS n_tickers,
       count(DISTINCT ticker) FILTER (regexp_matches(ticker, '[^\n]L')) AS n_uk_loose,
       n_tickers - n_uk_loose AS n_other_loose,
       count(DISTINCT ticker) FILTER (right(ticker, 2) IN ('.L', '.l')) AS n_uk,
       n_tickers - n_uk AS n_other
FROM ingest_panel
