-- The listed tickers' price rows with their profiles.
-- uses: price_projection, profile_fields
SELECT date, ticker, sector, adj_close, volume, div_yield, aum
FROM price_projection JOIN profile_fields USING (ticker) SEMI JOIN ticker_list USING (ticker)
