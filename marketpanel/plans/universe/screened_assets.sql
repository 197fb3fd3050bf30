-- The clean panel's assets, each with the first screening rule that it fails.
-- uses: clean_panel
WITH assets AS (
    SELECT ticker, sector, max(aum) AS aum, count(*) AS n_days, count(DISTINCT date) AS n_dates,
           min(date) AS first_date, max(date) AS last_date, avg(volume) AS avg_volume,
           right(ticker, 2) IN ('.L', '.l') AS is_uk,
           CASE WHEN sector = 'ETF' THEN 'ETF' WHEN is_uk THEN 'UK' ELSE 'US' END AS market
    FROM clean_panel GROUP BY ticker, sector
), markets (market, market_group, min_size) AS (
    VALUES ('ETF', 'ETFs (Protegidos)', NULL),
           ('UK', 'FTSE 100 (UK)', 3500000000),
           ('US', 'S&P 500 (USA)', 15000000000)
)
SELECT *,
       CASE WHEN n_days < 2300 THEN 'short_history'
            WHEN market = 'ETF' THEN NULL
            WHEN market = 'US' AND sector IS NULL THEN 'no_sector'
            WHEN (aum >= min_size) IS NOT TRUE THEN 'too_small'
            WHEN (avg_volume >= 250000) IS NOT TRUE THEN 'illiquid' END AS fault
FROM assets JOIN markets USING (market)
