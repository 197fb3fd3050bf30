-- The two required series side by side, without lag.
-- uses: macro_file_values
SELECT date, us.value AS us_inflation_exp, uk.value AS uk_cpi
FROM (FROM macro_file_values WHERE is_newest AND series_id = 'T10YIE') us
FULL JOIN (FROM macro_file_values WHERE is_newest AND series_id = 'GBRCPIALLMINMEI') uk USING (date)
