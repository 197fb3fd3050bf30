-- The daily rows within the US quotas.
-- uses: universe_rows, screened_assets
SELECT * FROM universe_rows SEMI JOIN (FROM screened_assets WHERE market = 'US') USING (ticker)
