-- The daily rows within the fund quota.
-- uses: universe_rows, screened_assets
SELECT * FROM universe_rows SEMI JOIN (FROM screened_assets WHERE market = 'ETF') USING (ticker)
