-- Every bar's exchange day.
SELECT ticker, ts, timezone(exchange_tz, ts)::DATE AS date FROM price_bars
