-- How many bars the UTC day misdates.
WITH days AS (
    SELECT exchange_tz, timezone(exchange_tz, ts)::DATE AS own, timezone('UTC', ts)::DATE AS utc
    FROM (SELECT DISTINCT ticker, exchange_tz, ts FROM price_bars)
)
SELECT exchange_tz, year(own)::INTEGER AS year, count(*) AS n_bars,
       count(*) FILTER (own <> utc) AS n_shifted,
       count(*) FILTER (isodow(utc) > 5 AND isodow(own) <= 5) AS n_onto_weekend,
       count(*) FILTER (month(own) <> month(utc)) AS n_other_month
FROM days GROUP BY ALL
