-- The period's bars in the panel's terms.
-- uses: period_bars
SELECT timezone('UTC', ts)::DATE AS date, ticker,
       CASE WHEN isfinite(close) THEN close END AS adj_close, volume
FROM period_bars
