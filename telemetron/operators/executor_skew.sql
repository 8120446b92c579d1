-- Latest numeric gauges of executors against the median of their application.
WITH g AS (
    SELECT process_id, raw_name, arg_max({'t': gauge_type, 'v': gauge_text}, seq) AS g
    FROM readings WHERE kind = 'gauge' AND regexp_matches(process_id, '\.[0-9]+$')
    GROUP BY process_id, raw_name
),
v AS (
    SELECT regexp_replace(process_id, '\.[0-9]+$', '') AS application,
           substr(raw_name, length(process_id) + 2) AS metric,
           regexp_extract(process_id, '[0-9]+$') AS executor, TRY_CAST(g.v AS DOUBLE) AS value
    FROM g WHERE g.t = 'number' AND starts_with(raw_name, process_id || '.')
),
m AS (
    SELECT application, metric, count(*) AS executors, quantile_disc(value, 0.5) AS median
    FROM v WHERE isfinite(value) GROUP BY application, metric HAVING count(*) >= 3
)
SELECT v.application, v.metric, executor, value, executors, median, value - median AS deviation
FROM v JOIN m ON v.application = m.application AND v.metric = m.metric WHERE isfinite(value)
