-- Per ticker and date, the nearest dates on either side on which each series matched a row.
-- uses: price_projection, macro_table
SELECT ticker, date,
       max(date) FILTER (us_inflation_exp IS NOT NULL) OVER earlier AS us_before,
       min(date) FILTER (us_inflation_exp IS NOT NULL) OVER later AS us_after,
       max(date) FILTER (uk_cpi IS NOT NULL) OVER earlier AS uk_before,
       min(date) FILTER (uk_cpi IS NOT NULL) OVER later AS uk_after
FROM (SELECT DISTINCT ticker, date FROM price_projection) LEFT JOIN macro_table USING (date)
WINDOW earlier AS (PARTITION BY ticker ORDER BY date),
       later AS (PARTITION BY ticker ORDER BY date DESC)
