-- Selected assets chained together by correlation.
-- uses: universe_assets, return_covariance
WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS one, unnest([ticker_b, ticker_a]) AS other
    FROM return_covariance WHERE ticker_a <> ticker_b AND n_days >= 252 AND correlation >= 0.55
), reach AS (
    SELECT ticker, ticker AS reached FROM universe_assets
    UNION
    SELECT ticker, other FROM reach JOIN links ON one = reached
)
SELECT ticker, min(reached) AS cluster_ticker, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE one = ticker) AS n_links
FROM reach GROUP BY ticker
