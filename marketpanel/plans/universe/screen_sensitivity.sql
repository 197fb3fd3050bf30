-- The screen and the cut under 36 sets of thresholds.
-- uses: screened_assets, universe_assets
WITH grid AS (
    FROM unnest([1260, 1800, 2300, 2500]) AS a (min_days), unnest([50, 100, 200]) AS b (size_pct),
         unnest([100000, 250000, 1000000]::BIGINT[]) AS c (min_volume),
         unnest(['US', 'UK', 'ETF']) AS d (market)
), passing AS (
    SELECT min_days, size_pct, min_volume, market, ticker,
           ticker IN (SELECT ticker FROM universe_assets) AS standard,
           row_number() OVER (PARTITION BY min_days, size_pct, min_volume, sector, is_uk
                              ORDER BY aum DESC NULLS LAST, ticker) <= quota AS chosen
    FROM grid JOIN screened_assets USING (market) LEFT JOIN sector_quotas USING (market, sector)
    WHERE n_days >= min_days AND (market = 'ETF' OR (
        aum >= min_size * size_pct // 100 AND avg_volume >= min_volume
        AND (is_uk OR sector IS NOT NULL)))
)
SELECT min_days, size_pct, min_volume, market, count(ticker) AS n_passing,
       count(*) FILTER (chosen) AS n_selected, count(*) FILTER (chosen AND standard) AS n_kept
FROM grid LEFT JOIN passing USING (min_days, size_pct, min_volume, market)
GROUP BY ALL
