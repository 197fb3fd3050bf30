-- How each quota was used.
-- uses: ticker_metrics, universe_assets
WITH taken AS (
    SELECT market, sector, count(*) AS n_eligible, count(*) FILTER (chosen) AS n_selected,
           min(aum) FILTER (chosen) AS cutoff_aum, max(aum) FILTER (NOT chosen) AS best_rejected_aum
    FROM (SELECT *, ticker IN (SELECT ticker FROM universe_assets) AS chosen FROM ticker_metrics)
    WHERE passes GROUP BY ALL
)
SELECT market, sector, coalesce(q.quota, 0) AS quota, coalesce(t.n_eligible, 0) AS n_eligible,
       coalesce(t.n_selected, 0) AS n_selected,
       greatest(coalesce(q.quota, 0) - coalesce(t.n_selected, 0), 0) AS n_unused,
       cutoff_aum, best_rejected_aum
FROM sector_quotas q FULL JOIN taken t USING (market, sector)
