-- All tickers' filled rows that have an inflation expectation.
-- uses: filled_rows
SELECT * FROM filled_rows WHERE us_inflation_exp IS NOT NULL
