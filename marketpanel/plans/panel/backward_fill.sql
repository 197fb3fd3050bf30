-- The remaining nulls filled from each ticker's later rows.
-- uses: forward_fill
SELECT * REPLACE (last_value(us_inflation_exp IGNORE NULLS) OVER w AS us_inflation_exp,
                  last_value(uk_cpi IGNORE NULLS) OVER w AS uk_cpi)
FROM forward_fill
WINDOW w AS (PARTITION BY ticker ORDER BY date DESC)
