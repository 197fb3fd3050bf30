-- The two required series side by side.
-- uses: series_lag
SELECT date, us.value AS us_inflation_exp, uk.value AS uk_cpi
FROM (SELECT * FROM series_lag WHERE series_id = 'T10YIE') us
FULL JOIN (SELECT * FROM series_lag WHERE series_id = 'GBRCPIALLMINMEI') uk USING (date)
