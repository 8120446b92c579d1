-- Per application: processes, executors and drivers, start span, reading span, silent processes.
WITH seen AS (
    SELECT process_id, MIN(ts) AS first_reading_at, MAX(ts) AS last_reading_at FROM readings GROUP BY process_id
),
p AS (
    SELECT p.process_id, p.started_at, s.first_reading_at, s.last_reading_at,
           regexp_extract(p.process_id, '^(.+)\.(driver|[0-9]+)$', 1) AS app,
           regexp_extract(p.process_id, '^(.+)\.(driver|[0-9]+)$', 2) AS suffix
    FROM processes p LEFT JOIN seen s USING (process_id)
)
SELECT CASE WHEN app <> '' THEN app ELSE process_id END AS app_id,
       CAST(COUNT(*) AS BIGINT) AS processes,
       CAST(COUNT_IF(COALESCE(regexp_full_match(suffix, '[0-9]+'), false)) AS BIGINT) AS executors,
       CAST(COUNT_IF(COALESCE(suffix = 'driver', false)) AS BIGINT) AS drivers,
       MIN(started_at) AS first_started_at, MAX(started_at) AS last_started_at,
       MIN(first_reading_at) AS first_reading_at, MAX(last_reading_at) AS last_reading_at,
       CAST(COUNT_IF(first_reading_at IS NULL) AS BIGINT) AS silent_processes
FROM p GROUP BY 1
