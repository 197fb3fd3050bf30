-- Each currency's latest usable quote on every calendar day.
WITH quotes AS (
    SELECT currency, date AS rate_date, arg_max(rate, fetched_at) AS rate
    FROM exchange_rates WHERE isfinite(rate) AND rate > 0 GROUP BY ALL
), spans AS (
    SELECT currency, min(rate_date) AS first_date, max(max(rate_date)) OVER () AS last_date
    FROM quotes GROUP BY currency
), days AS (
    SELECT currency, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date
    FROM spans
)
SELECT d.currency, date, rate, rate_date
FROM days d ASOF JOIN quotes q ON q.currency = d.currency AND date >= rate_date
