-- The bars whose exchange day lies in the study period.
SELECT * FROM price_bars
WHERE timezone(exchange_tz, ts)::DATE BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
