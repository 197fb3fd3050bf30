-- One current bar per ticker and exchange day.
SELECT ticker, timezone(exchange_tz, ts)::DATE AS date,
       CASE WHEN isfinite(close) AND close > 0 THEN close END AS close,
       CASE WHEN volume >= 0 THEN volume END AS volume,
       fetched_at
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, ts DESC) = 1
