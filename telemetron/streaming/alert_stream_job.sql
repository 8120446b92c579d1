-- Runs of reported values that met an alert's rule for long enough, over all readings at once.
WITH rules(rule, metric, sign, threshold, lasting) AS (
    VALUES ('low_memory', 'blockmanager_memory_remainingmem_mb', -1, 100, INTERVAL 1 HOUR), ('unhealthy', 'ingest_ishealthy', -1, 1, INTERVAL 10 MINUTE),
           ('commit_lag', 'ingest_lastcommitlag', 1, 60000, INTERVAL 1 HOUR)
),
s AS (
    SELECT rule, process_id, raw_name, kind, tick, value, sign, lasting, NOT isnan(value) AND sign * value > sign * threshold AS met
    FROM {{telemetron.operators.periodic_report}} JOIN rules ON name = metric OR ends_with(name, '_' || metric) WHERE kind IN ('gauge', 'counter')
),
g AS (
    SELECT *, lead(tick) OVER w AS next_tick, SUM(CASE WHEN met THEN 0 ELSE 1 END) OVER w AS run
    FROM s WINDOW w AS (PARTITION BY rule, process_id, raw_name, kind ORDER BY tick)
),
runs AS (
    SELECT rule, process_id, raw_name, kind, lasting, run, MIN(tick) AS since, CASE WHEN COUNT(next_tick) = COUNT(*) THEN MAX(next_tick) END AS resolved_at,
           ANY_VALUE(sign) * MAX(sign * value) AS worst_value
    FROM g WHERE met GROUP BY ALL
),
ends AS (SELECT process_id, MAX(make_timestamp(epoch_us(ts) - epoch_us(ts) % 10000000)) AS last_tick FROM readings GROUP BY process_id)
SELECT rule, process_id, raw_name, kind, since, since + lasting AS fired_at, resolved_at, worst_value
FROM runs JOIN ends USING (process_id) WHERE COALESCE(resolved_at, last_tick) >= since + lasting
