-- Every ticker's mean volume and rows.
-- uses: screened_assets
SELECT ticker, avg_volume, n_days FROM screened_assets
