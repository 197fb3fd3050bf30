-- The bars of the feed and of the downloads together.
-- uses: downloaded_price_bars
SELECT * REPLACE (CASE WHEN isfinite(close) THEN close END AS close) FROM price_bars
UNION ALL
SELECT * FROM downloaded_price_bars
