-- A panel of all tickers, compared with the list.
-- uses: filled_rows
WITH loaded AS (
    SELECT DISTINCT ticker, sector FROM filled_rows WHERE us_inflation_exp IS NOT NULL
)
SELECT 'missing' AS check_name, ticker FROM ticker_list ANTI JOIN loaded USING (ticker)
UNION
SELECT 'unexpected', ticker FROM loaded ANTI JOIN ticker_list USING (ticker)
UNION
SELECT 'unknown_sector', ticker FROM loaded WHERE sector = 'Unknown'
