-- Daily quantiles of each application's timers over the values of all its processes.
WITH o AS (
    SELECT DISTINCT process_id, seq, raw_name, value, ts FROM observations WHERE kind = 'timer' AND value IS NOT NULL
),
v AS (
    SELECT COALESCE(p.cluster_id, 'undefined') AS cluster_id, COALESCE(p.driver, 'undefined') AS driver,
           CASE WHEN starts_with(raw_name, process_id || '.')
                THEN regexp_replace(substr(raw_name, length(process_id) + 2), '^driver\.', '') ELSE raw_name END AS metric,
           CAST(ts AS DATE) AS day, process_id, value
    FROM o LEFT JOIN processes p USING (process_id)
),
r AS (
    SELECT *, row_number() OVER (g ORDER BY value) AS place, COUNT(*) OVER g AS n,
           first_value(process_id) OVER (g ORDER BY value DESC, process_id) AS slowest
    FROM v WINDOW g AS (PARTITION BY cluster_id, driver, metric, day)
)
SELECT cluster_id, driver, metric, day, COUNT(DISTINCT process_id) AS processes, COUNT(*) AS count,
       MIN(value) FILTER (WHERE place * 1000 >= 500 * n) * (CAST(1 AS DOUBLE) / 1e9) AS p50,
       MIN(value) FILTER (WHERE place * 1000 >= 750 * n) * (CAST(1 AS DOUBLE) / 1e9) AS p75,
       MIN(value) FILTER (WHERE place * 1000 >= 950 * n) * (CAST(1 AS DOUBLE) / 1e9) AS p95,
       MIN(value) FILTER (WHERE place * 1000 >= 980 * n) * (CAST(1 AS DOUBLE) / 1e9) AS p98,
       MIN(value) FILTER (WHERE place * 1000 >= 990 * n) * (CAST(1 AS DOUBLE) / 1e9) AS p99,
       MIN(value) FILTER (WHERE place * 1000 >= 999 * n) * (CAST(1 AS DOUBLE) / 1e9) AS p999,
       MIN(slowest) AS slowest_process
FROM r GROUP BY cluster_id, driver, metric, day
