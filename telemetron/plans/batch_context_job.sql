-- Every streaming batch with its driver's gauges as of the batch's beginning.
WITH known AS (SELECT process_id FROM processes UNION SELECT process_id FROM addresses UNION SELECT process_id FROM readings),
labels AS (
    SELECT k.process_id, COALESCE(p.driver, 'undefined') AS driver, COALESCE(p.cluster_id, 'undefined') AS cluster_id, i.instance, p.job_id
    FROM known k LEFT JOIN processes p USING (process_id) LEFT JOIN ({{telemetron.operators.instance_labels}}) i USING (process_id)
    WHERE NOT regexp_matches(k.process_id, '\.[0-9]+$')
),
events AS (
    SELECT DISTINCT driver, COALESCE(cluster_id, 'undefined') AS cluster_id, instance, job_id, seq, query_id, batch_id, ts,
           CAST(json_extract(duration_ms, '$.triggerExecution') AS BIGINT) AS batch_ms
    FROM progress
),
gauges AS (
    SELECT g.process_id, g.raw_name, g.name, g.value, r.ts, g.seq
    FROM ({{telemetron.operators.gauge_samples}}) g JOIN (SELECT DISTINCT process_id, seq, ts FROM readings) r USING (process_id, seq)
),
latest AS (
    SELECT e.driver, e.seq, l.process_id, g.raw_name, max(struct_pack(ts := g.ts, seq := g.seq, name := g.name, value := g.value)) AS g
    FROM events e
    JOIN labels l ON l.driver = e.driver AND l.cluster_id = e.cluster_id AND l.instance IS NOT DISTINCT FROM e.instance
                 AND l.job_id IS NOT DISTINCT FROM e.job_id
    JOIN gauges g ON g.process_id = l.process_id AND g.ts <= e.ts
    GROUP BY ALL
)
SELECT e.driver, e.seq, e.query_id, e.batch_id, e.ts, e.batch_ms, l.process_id, l.raw_name, l.g.name AS name, l.g.value AS value,
       (epoch_us(e.ts) - epoch_us(l.g.ts)) / 1e6 AS age_seconds
FROM events e LEFT JOIN latest l ON l.driver = e.driver AND l.seq = e.seq
