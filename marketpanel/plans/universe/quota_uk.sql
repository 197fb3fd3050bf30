-- The daily rows within the UK quotas.
-- uses: universe_rows, screened_assets
SELECT * FROM universe_rows SEMI JOIN (FROM screened_assets WHERE market = 'UK') USING (ticker)
