-- Month-end closes in dollars, less the London ones from before the pound's first rate.
-- uses: monthly_returns, pound_rates
SELECT ticker, month, if(right(ticker, 2) IN ('.L', '.l'), close / 100 * pound, close) AS close_usd
FROM monthly_returns ASOF LEFT JOIN pound_rates ON last_day(month) >= date
WHERE close_usd IS NOT NULL
