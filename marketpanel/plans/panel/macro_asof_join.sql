-- Price rows with the latest macro values up to their date.
-- uses: attach_profiles, macro_carried
SELECT p.*, us_inflation_exp, uk_cpi
FROM attach_profiles p ASOF LEFT JOIN macro_carried m ON p.date >= m.date
