-- The current bars after the downloads are merged in.
-- uses: daily_bars, bar_files_stack
WITH downloaded AS (
    SELECT s.ticker, local_date AS date,
           CASE WHEN adj_close > 0 THEN adj_close END AS close,
           CASE WHEN volume >= 0 THEN volume END AS volume, fetched_at
    FROM bar_files_stack s JOIN bar_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY s.ticker, local_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
), merged AS (
    SELECT d.*, CASE WHEN b.ticker IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
    FROM downloaded d LEFT JOIN daily_bars b ON b.ticker = d.ticker AND b.date = d.date
    WHERE b.ticker IS NULL OR d.fetched_at > b.fetched_at
)
SELECT * FROM merged
UNION ALL
SELECT *, 'kept' FROM daily_bars ANTI JOIN merged USING (ticker, date)
