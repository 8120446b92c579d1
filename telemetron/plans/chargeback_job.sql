-- Process hours, CPU seconds and memory of each application and day; stretches are compared with every day they may touch.
WITH days AS (SELECT CAST(UNNEST(generate_series((SELECT MIN(ts)::DATE FROM jvm_samples), (SELECT MAX(ts)::DATE FROM jvm_samples), INTERVAL 1 DAY)) AS DATE) AS day),
s AS (
    SELECT process_id, name, ts, value, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev
    FROM jvm_samples WHERE name IN ('process_cpu_seconds_total', 'jvm_memory_bytes_used') AND isfinite(value)
    WINDOW w AS (PARTITION BY process_id, name, label_value ORDER BY ts, push_seq)
),
stretches AS (
    SELECT process_id, MIN(ts) AS a, MAX(ts) AS b, 1 AS running, 0 AS cpu, 0 AS bytes FROM jvm_samples GROUP BY process_id
    UNION ALL
    SELECT process_id, prev_ts, ts, 0, CASE WHEN name <> 'process_cpu_seconds_total' THEN 0 WHEN value < prev THEN value ELSE value - prev END,
           CASE WHEN name = 'jvm_memory_bytes_used' THEN prev ELSE 0 END
    FROM s WHERE prev_ts IS NOT NULL
),
cut AS (
    SELECT *, (epoch_us(least(b, day + INTERVAL 1 DAY)) - epoch_us(greatest(a, day::TIMESTAMP))) / 3.6e9 AS hours, (epoch_us(b) - epoch_us(a)) / 3.6e9 AS all_hours
    FROM stretches JOIN days ON day BETWEEN a::DATE AND b::DATE
)
SELECT COALESCE(p.cluster_id, 'undefined') AS cluster_id, COALESCE(p.driver, 'undefined') AS driver, day,
       COUNT(DISTINCT process_id) FILTER (WHERE running = 1 AND hours > 0) AS processes, SUM(running * hours) AS process_hours,
       SUM(CASE WHEN all_hours > 0 THEN cpu * hours / all_hours ELSE cpu END) AS cpu_seconds, SUM(bytes / 1e9 * hours) AS gb_hours
FROM cut LEFT JOIN processes p USING (process_id) GROUP BY ALL HAVING SUM(running * hours) > 0
