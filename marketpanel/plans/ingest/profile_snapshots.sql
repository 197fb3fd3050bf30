-- Sector, yield and size of every usable profile.
-- uses: usable_profiles
WITH written AS (
    SELECT ticker, fetched_at,
           CASE WHEN NOT json_exists(info, '$.sector') THEN 'Unknown'
                WHEN json_type(info, '$.sector') = 'VARCHAR' THEN info ->> '$.sector' END AS sector,
           CASE WHEN json_exists(info, '$.dividendYield') THEN info ->> '$.dividendYield'
                ELSE '0' END AS dividend,
           CASE WHEN json_exists(info, '$.totalAssets') THEN info ->> '$.totalAssets'
                WHEN json_exists(info, '$.marketCap') THEN info ->> '$.marketCap'
                ELSE '0' END AS size,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number
    FROM usable_profiles
)
SELECT ticker, fetched_at, sector,
       CASE WHEN regexp_full_match(dividend, number) AND isfinite(TRY_CAST(dividend AS DOUBLE))
            THEN TRY_CAST(dividend AS DOUBLE) END AS div_yield,
       CASE WHEN regexp_full_match(size, number)
            THEN TRY_CAST(trunc(TRY_CAST(size AS DOUBLE)) AS BIGINT) END AS aum
FROM written
