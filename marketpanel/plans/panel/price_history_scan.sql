-- The listed tickers' bars of the period.
-- uses: period_bars
SELECT * FROM period_bars SEMI JOIN ticker_list USING (ticker)
