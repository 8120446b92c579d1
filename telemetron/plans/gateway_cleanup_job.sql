-- Grouping keys whose last push of any kind lies more than a day before the latest push of all.
WITH keys AS (
    SELECT process_id, cluster_id, driver, instance, job_id, executor FROM {{telemetron.operators.attach_labels_standard}}
    UNION
    SELECT process_id, cluster_id, driver, instance, job_id, executor FROM {{telemetron.plans.registry_report_job}}
),
pushes AS (
    SELECT k.* EXCLUDE (process_id), ts FROM keys k JOIN (
        SELECT process_id, ts FROM readings UNION ALL SELECT process_id, ts FROM jvm_samples
    ) USING (process_id)
    UNION ALL
    SELECT COALESCE(cluster_id, 'undefined'), driver, instance, job_id, NULL, ts FROM progress
),
last AS (SELECT cluster_id, driver, instance, job_id, executor, MAX(ts) AS last_push FROM pushes GROUP BY ALL)
SELECT 'http://gw.invalid:9091/metrics/job/spark-push-gateway/driver/' || url_encode(driver) || '/cluster_id/' || url_encode(cluster_id)
       || COALESCE('/instance/' || url_encode(instance), '') || COALESCE('/job_id/' || url_encode(job_id), '')
       || COALESCE('/executor/' || url_encode(executor), '') AS url,
       'DELETE' AS method, cluster_id, driver, instance, job_id, executor, last_push
FROM last WHERE last_push < (SELECT MAX(last_push) FROM last) - INTERVAL 24 HOUR
