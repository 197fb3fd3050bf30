-- The selection at each month end.
-- uses: monthly_candidates
WITH ranked AS (
    SELECT month, ticker, market, sector, aum,
           row_number() OVER (PARTITION BY month, sector, is_uk
                              ORDER BY aum DESC NULLS LAST, ticker)::INTEGER AS sector_rank
    FROM monthly_candidates
    WHERE n_days >= 252
      AND (sector = 'ETF' OR (aum >= if(is_uk, 3500000000, 15000000000) AND avg_volume >= 250000))
)
SELECT ranked.* FROM ranked JOIN sector_quotas USING (market, sector) WHERE sector_rank <= quota
