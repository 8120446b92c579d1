-- Every series of the periodic reports per day, with the growth of counts since the sample before.
WITH steps AS (
    SELECT *, CAST(tick AS DATE) AS day, lag(value) OVER (PARTITION BY process_id, raw_name, kind, name, quantile ORDER BY tick) AS before
    FROM {{telemetron.plans.registry_report_job}}
)
SELECT process_id, raw_name, kind, name, quantile, day, COUNT(*) AS samples,
       MIN(value) FILTER (WHERE NOT isnan(value)) AS min_value, MAX(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       AVG(value) FILTER (WHERE NOT isnan(value)) AS avg_value, arg_max(value, tick) AS last_value,
       SUM(CASE WHEN kind = 'meter' OR (kind IN ('histogram', 'timer') AND quantile IS NULL)
                THEN CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END END) AS increase,
       cluster_id, driver, instance, job_id, executor
FROM steps GROUP BY ALL
