-- Each ticker's versions of sector, yield and size.
-- uses: profile_snapshots
WITH starts AS (
    SELECT * FROM profile_snapshots
    QUALIFY (sector, div_yield, aum) IS DISTINCT FROM
            lag((sector, div_yield, aum)) OVER (PARTITION BY ticker ORDER BY fetched_at)
)
SELECT ticker, (row_number() OVER w)::INTEGER AS version_no, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to, sector, div_yield, aum
FROM starts
WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at)
