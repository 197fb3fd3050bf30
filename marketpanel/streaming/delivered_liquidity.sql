-- Each ticker's history and mean volume over all deliveries.
SELECT ticker, count(*) AS n_days, avg(volume) AS avg_volume,
       max(timezone(exchange_tz, ts)::DATE) AS last_date,
       n_days >= 2300 AS long_enough, (avg_volume >= 250000) IS TRUE AS liquid
FROM price_bars WHERE timezone(exchange_tz, ts)::DATE >= DATE '2016-01-01'
GROUP BY ticker
