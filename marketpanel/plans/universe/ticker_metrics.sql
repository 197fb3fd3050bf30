-- Every asset's figures and screen result.
-- uses: screened_assets
SELECT ticker, market, sector, aum, n_days, n_dates, first_date, last_date, avg_volume,
       fault IS NULL AS passes
FROM screened_assets
