-- The universe after unused places are passed on.
-- uses: ticker_metrics, selection_reasons
WITH queue AS (
    SELECT m.ticker, m.market, m.sector, aum, reason, row_number() OVER (
        PARTITION BY m.market ORDER BY reason = 'over_quota', aum DESC, m.ticker) AS place
    FROM ticker_metrics m JOIN selection_reasons USING (ticker)
    WHERE reason IN ('selected', 'over_quota')
)
SELECT ticker, market, sector, aum, if(reason = 'selected', 'quota', 'spare') AS route
FROM queue JOIN (SELECT market, sum(quota) AS places FROM sector_quotas GROUP BY ALL) USING (market)
WHERE reason = 'selected' OR (market <> 'ETF' AND place <= places)
