-- Every data line of the successful macro downloads, accepted or not.
-- uses: macro_layouts
WITH numbered AS (
    SELECT file_id, series_id, fetched_at, len(header) AS width, date_at,
           unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM macro_layouts
), picked AS (
    SELECT *, trim(split(line, ',')[date_at], ' ') AS date_text,
           trim(split(line, ',')[CASE WHEN date_at = 1 THEN 2 ELSE 1 END], ' ') AS value_text
    FROM numbered WHERE line_no > 0
)
SELECT file_id, series_id, fetched_at, width, line_no::INTEGER AS line_no, date_text, value_text,
       CASE WHEN regexp_matches(date_text, '^\d{4}-\d\d-\d\d($|[ T])')
            THEN TRY_CAST(date_text[:10] AS DATE) END AS date,
       CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(TRY_CAST(value_text AS DOUBLE))
            THEN TRY_CAST(value_text AS DOUBLE) END AS value
FROM picked
