-- The rules that each delivery breaks.
WITH deliveries AS (
    SELECT *, count(*) AS n_copies FROM price_bars GROUP BY ALL
), judged AS (
    SELECT ticker, ts, fetched_at, unnest([
        CASE WHEN close IS NULL OR isnan(close) THEN 'close_missing'
             WHEN isinf(close) OR close <= 0 THEN 'close_invalid' END,
        CASE WHEN volume IS NULL THEN 'volume_missing' WHEN volume < 0 THEN 'volume_negative' END,
        CASE WHEN timezone(exchange_tz, ts)::TIME <> TIME '00:00:00' THEN 'not_midnight' END,
        CASE WHEN n_copies > 1 THEN 'repeated' END
    ]) AS rule, n_copies
    FROM deliveries
)
SELECT * FROM judged WHERE rule IS NOT NULL
