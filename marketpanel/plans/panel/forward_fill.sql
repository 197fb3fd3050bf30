-- Matched macro values carried forward per ticker.
-- uses: macro_left_join
SELECT * REPLACE (last_value(us_inflation_exp IGNORE NULLS) OVER w AS us_inflation_exp,
                  last_value(uk_cpi IGNORE NULLS) OVER w AS uk_cpi)
FROM macro_left_join
WINDOW w AS (PARTITION BY ticker ORDER BY date)
