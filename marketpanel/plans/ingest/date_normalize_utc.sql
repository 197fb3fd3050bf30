-- Every bar's UTC day.
SELECT ticker, ts, timezone('UTC', ts)::DATE AS date FROM price_bars
