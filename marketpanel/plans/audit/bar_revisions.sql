-- The versions of a bar that differ from the one before.
WITH versions AS (
    SELECT DISTINCT ticker, ts, fetched_at,
           CASE WHEN isfinite(close) THEN close END AS close, volume
    FROM price_bars
)
SELECT ticker, ts, fetched_at, lag(fetched_at) OVER w AS previous_fetched_at,
       lag(close) OVER w AS old_close, close AS new_close,
       lag(volume) OVER w AS old_volume, volume AS new_volume
FROM versions
WINDOW w AS (PARTITION BY ticker, ts ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL
    AND (old_close IS DISTINCT FROM new_close OR old_volume IS DISTINCT FROM new_volume)
