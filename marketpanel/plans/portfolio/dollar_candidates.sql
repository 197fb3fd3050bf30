-- Each month's candidates with their size in dollars, less the London ones that have no rate yet.
-- uses: monthly_candidates, pound_rates
SELECT c.*, if(is_uk, pound, 1) AS rate, aum * rate AS aum_usd
FROM monthly_candidates c ASOF LEFT JOIN pound_rates ON last_day(month) >= date
WHERE rate IS NOT NULL
