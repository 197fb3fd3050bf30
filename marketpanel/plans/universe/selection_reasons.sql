-- Why each asset is in or out.
-- uses: screened_assets
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY sector, is_uk, fault ORDER BY aum DESC NULLS LAST, ticker)::INTEGER AS place
    FROM screened_assets LEFT JOIN sector_quotas USING (market, sector)
)
SELECT ticker, market, sector,
       CASE WHEN fault IS NOT NULL THEN fault WHEN quota IS NULL THEN 'no_quota'
            WHEN place > quota THEN 'over_quota' ELSE 'selected' END AS reason,
       CASE WHEN fault IS NULL AND quota IS NOT NULL THEN place END AS sector_rank
FROM ranked
