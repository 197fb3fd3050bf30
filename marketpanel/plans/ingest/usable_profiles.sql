-- The distinct profiles that are JSON objects.
SELECT DISTINCT ticker, fetched_at, info
FROM instrument_profiles
WHERE CASE WHEN json_valid(info) THEN json_type(info) = 'OBJECT' END
