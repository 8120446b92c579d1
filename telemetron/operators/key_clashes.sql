-- Processes that push under one grouping key at the same time, found by comparing all pairs.
WITH spans AS (
    SELECT process_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts
    FROM (SELECT process_id, ts FROM readings UNION ALL SELECT process_id, ts FROM jvm_samples) GROUP BY process_id
),
keys AS (
    SELECT process_id, cluster_id, driver, instance, job_id, executor FROM {{telemetron.operators.attach_labels_standard}}
    UNION
    SELECT process_id, cluster_id, driver, instance, job_id, executor FROM {{telemetron.plans.registry_report_job}}
),
keyed AS (
    SELECT process_id, first_ts, last_ts,
           'http://gw.invalid:9091/metrics/job/spark-push-gateway/driver/' || url_encode(driver) || '/cluster_id/' || url_encode(cluster_id)
           || COALESCE('/instance/' || url_encode(instance), '') || COALESCE('/job_id/' || url_encode(job_id), '')
           || COALESCE('/executor/' || url_encode(executor), '') AS url
    FROM spans JOIN keys USING (process_id)
),
pairs AS (
    SELECT a.process_id, a.url, a.first_ts, a.last_ts, epoch_us(greatest(a.first_ts, b.first_ts)) AS met, epoch_us(least(a.last_ts, b.last_ts)) AS parted
    FROM keyed a JOIN keyed b ON a.url = b.url AND a.process_id <> b.process_id AND a.first_ts <= b.last_ts AND b.first_ts <= a.last_ts
),
seen AS (
    SELECT *, MAX(parted) OVER (PARTITION BY process_id ORDER BY met, parted ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM pairs
)
SELECT process_id, url, first_ts, last_ts, COUNT(*) AS rivals,
       CAST(SUM(greatest(0, parted - greatest(met, COALESCE(covered, met)))) AS DOUBLE) / 1e6 AS shared_seconds
FROM seen GROUP BY ALL
