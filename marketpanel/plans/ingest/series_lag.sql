-- The two required series, with the UK price index one observation late.
-- uses: macro_file_values
SELECT series_id, date,
       CASE WHEN series_id = 'T10YIE' THEN value
            ELSE lag(value) OVER (PARTITION BY series_id ORDER BY date) END AS value
FROM macro_file_values
WHERE is_newest AND series_id IN ('T10YIE', 'GBRCPIALLMINMEI')
