-- The pound's worth in dollars on every calendar day.
-- uses: daily_exchange_rates
SELECT date, rate AS pound FROM daily_exchange_rates WHERE currency = 'GBP'
