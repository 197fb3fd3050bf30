-- The macro table with each series' latest value carried over its nulls.
-- uses: macro_table
SELECT date,
       last_value(us_inflation_exp IGNORE NULLS) OVER (ORDER BY date) AS us_inflation_exp,
       last_value(uk_cpi IGNORE NULLS) OVER (ORDER BY date) AS uk_cpi
FROM macro_table
