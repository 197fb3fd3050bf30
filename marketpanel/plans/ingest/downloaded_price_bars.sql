-- The bars of all downloads, in the shape of the price feed.
-- uses: bar_file_lines
SELECT l.ticker, stamp::TIMESTAMPTZ AS ts, stamp[20:] AS exchange_tz, adj_close AS close, volume,
       fetched_at
FROM bar_file_lines l JOIN bar_files USING (file_id)
