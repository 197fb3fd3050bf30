-- The lines and header of each successful macro download, and the position of its date column.
WITH split AS (
    SELECT file_id, series_id, fetched_at,
           [line FOR line IN regexp_split_to_array(body, '\r?\n') IF trim(line, ' ') <> ''] AS lines
    FROM macro_files WHERE http_status = 200
), headed AS (
    SELECT *, [upper(trim(name, ' ')) FOR name IN split(lines[1], ',')] AS header
    FROM split WHERE len(lines) > 0
)
SELECT *, coalesce(list_position(header, 'DATE'), 1) AS date_at FROM headed
