-- The good lines of all bar downloads, with their time as written.
WITH split AS (
    SELECT file_id, ticker,
           [line FOR line IN regexp_split_to_array(body, '\r?\n') IF trim(line, ' ') <> ''] AS lines
    FROM bar_files
), numbered AS (
    SELECT file_id, ticker, [upper(trim(name, ' ')) FOR name IN split(lines[1], ',')] AS header,
           unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM split
), picked AS (
    SELECT file_id, ticker, line_no,
           trim(split(line, ',')[list_position(header, 'DATE')], ' ') AS stamp,
           trim(split(line, ',')[list_position(header, 'CLOSE')], ' ') AS close,
           trim(split(line, ',')[list_position(header, 'VOLUME')], ' ') AS shares,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number
    FROM numbered
    WHERE line_no > 0 AND len(split(line, ',')) = len(header)
      AND list_has_all(header, ['DATE', 'CLOSE', 'VOLUME'])
)
SELECT file_id, line_no::INTEGER AS line_no, ticker, stamp,
       TRY_CAST(stamp[:10] AS DATE) AS local_date,
       timezone('UTC', TRY_CAST(stamp AS TIMESTAMPTZ))::DATE AS date,
       CASE WHEN regexp_full_match(close, number) AND isfinite(TRY_CAST(close AS DOUBLE))
            THEN TRY_CAST(close AS DOUBLE) END AS adj_close,
       CASE WHEN regexp_full_match(shares, number)
            THEN TRY_CAST(trunc(TRY_CAST(shares AS DOUBLE)) AS BIGINT) END AS volume
FROM picked
WHERE regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:\d\d')
  AND TRY_CAST(stamp AS TIMESTAMPTZ) IS NOT NULL
