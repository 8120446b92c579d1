-- Gauges and counters added up over each application's running processes, looked up anew at every full hour.
WITH v AS (
    SELECT process_id, raw_name, kind, ts, seq,
           CASE WHEN kind = 'counter' THEN CAST(count AS DOUBLE) WHEN gauge_type = 'number' THEN TRY_CAST(gauge_text AS DOUBLE)
                WHEN gauge_type = 'boolean' AND gauge_text = 'true' THEN 1 WHEN gauge_type = 'boolean' AND gauge_text = 'false' THEN 0 END AS value
    FROM readings WHERE kind IN ('gauge', 'counter')
),
hours AS (SELECT UNNEST(generate_series((SELECT date_trunc('hour', MIN(ts)) FROM readings), (SELECT MAX(ts) FROM readings), INTERVAL 1 HOUR)) AS hour),
ends AS (SELECT process_id, MAX(ts) AS last_ts FROM readings GROUP BY process_id),
current AS (
    SELECT process_id, raw_name, kind, hour, arg_max(value, (ts, seq)) AS value
    FROM v JOIN ends USING (process_id) JOIN hours ON ts <= hour AND hour <= last_ts WHERE value IS NOT NULL GROUP BY ALL
),
named AS (
    SELECT COALESCE(p.cluster_id, 'undefined') AS cluster_id, COALESCE(p.driver, 'undefined') AS driver,
           CASE WHEN starts_with(raw_name, process_id || '.')
                THEN regexp_replace(substr(raw_name, length(process_id) + 2), '^driver\.', '') ELSE raw_name END AS metric,
           kind, hour, process_id, value
    FROM current LEFT JOIN processes p USING (process_id) WHERE isfinite(value)
)
SELECT cluster_id, driver, metric, kind, hour, COUNT(DISTINCT process_id) AS processes, SUM(value) AS total, AVG(value) AS average, MAX(value) AS maximum,
       first(process_id ORDER BY value DESC, process_id) AS top_process
FROM named GROUP BY cluster_id, driver, metric, kind, hour
