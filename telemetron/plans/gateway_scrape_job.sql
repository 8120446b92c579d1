-- Per grouping key and family, the samples of the latest push.
WITH standard AS (
    SELECT 'standard' AS source, 0 AS place, process_id, (SELECT MIN(ts) FROM jvm_samples j WHERE j.process_id = s.process_id AND j.push_seq = s.push_seq) AS ts,
           l.cluster_id, l.driver, l.instance, l.job_id, l.executor, family, type, name, label_name, label_value, value
    FROM {{telemetron.plans.gateway_state_job}} s
    JOIN (SELECT DISTINCT process_id, cluster_id, driver, instance, job_id, executor FROM {{telemetron.operators.attach_labels_standard}}) l USING (process_id)
),
registry AS (
    SELECT 'registry' AS source, 1 AS place, process_id, tick AS ts, cluster_id, driver, instance, job_id, executor, family, type, name,
           CASE WHEN quantile IS NOT NULL THEN 'quantile' END AS label_name, quantile AS label_value, value
    FROM {{telemetron.plans.registry_report_job}}
    QUALIFY rank() OVER (PARTITION BY process_id, family
                         ORDER BY tick DESC, list_position(['gauge', 'counter', 'histogram', 'timer', 'meter'], kind), raw_name) = 1
),
events AS (
    SELECT COALESCE(cluster_id, 'undefined') AS cluster_id, driver, instance, job_id, arg_max(ts, seq) AS ts FROM progress GROUP BY ALL
),
queries AS (
    SELECT 'progress' AS source, 2 AS place, NULL AS process_id, e.ts, e.cluster_id, e.driver, e.instance, e.job_id, NULL AS executor,
           name AS family, type, name, NULL AS label_name, NULL AS label_value, value
    FROM {{telemetron.operators.progress_samples}} s JOIN events e
      ON e.cluster_id = COALESCE(s.cluster_id, 'undefined') AND e.driver = s.driver
     AND e.instance IS NOT DISTINCT FROM s.instance AND e.job_id IS NOT DISTINCT FROM s.job_id
),
pushed AS (SELECT * FROM standard UNION ALL SELECT * FROM registry UNION ALL SELECT * FROM queries)
SELECT cluster_id, driver, instance, job_id, executor, family, lower(type) AS type, name, label_name, label_value, value, source, process_id
FROM pushed
QUALIFY rank() OVER (PARTITION BY cluster_id, driver, instance, job_id, executor, family
                     ORDER BY epoch_us(ts) // 10000000 DESC, place DESC, process_id DESC) = 1
