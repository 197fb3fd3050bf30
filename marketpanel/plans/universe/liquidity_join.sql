-- The clean rows with their ticker's liquidity.
-- uses: clean_panel, ticker_liquidity
SELECT * FROM clean_panel JOIN ticker_liquidity USING (ticker)
