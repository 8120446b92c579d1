-- The nine progress metrics after each event, in arrival order.
WITH e AS (
    SELECT cluster_id, driver, instance, job_id, query_id, batch_id, seq, ts, num_input_rows,
           COALESCE(input_rows_per_second, CAST('NaN' AS DOUBLE)) AS in_rate,
           COALESCE(processed_rows_per_second, CAST('NaN' AS DOUBLE)) AS out_rate,
           TRY_CAST(json_extract_string(duration_ms, '$.triggerExecution') AS BIGINT) AS trigger_ms,
           TRY_CAST(json_extract_string(duration_ms, '$.getBatch') AS BIGINT) AS get_batch_ms,
           COALESCE(TRY_CAST(json_extract_string(duration_ms, '$.getOffset') AS BIGINT),
                    TRY_CAST(json_extract_string(duration_ms, '$.latestOffset') AS BIGINT)) AS get_offset_ms
    FROM progress
)
SELECT cluster_id, driver, instance, job_id, seq, ts,
       CAST(COUNT(*) OVER (PARTITION BY cluster_id, driver, instance, job_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS batches_total,
       CAST(SUM(num_input_rows) OVER (PARTITION BY cluster_id, driver, instance, job_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS input_rows_total,
       CAST(SUM(CASE WHEN num_input_rows > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY cluster_id, driver, instance, job_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS completed_non_empty_jobs,
       num_input_rows AS num_input_rows_for_job,
       in_rate AS input_rows_per_second,
       out_rate AS processed_rows_per_second,
       CAST(COALESCE(last_value(trigger_ms IGNORE NULLS) OVER (PARTITION BY cluster_id, driver, instance, job_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS query_duration_ms,
       CAST(COALESCE(last_value(get_batch_ms IGNORE NULLS) OVER (PARTITION BY cluster_id, driver, instance, job_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS query_duration_get_batch_ms,
       CAST(COALESCE(last_value(get_offset_ms IGNORE NULLS) OVER (PARTITION BY cluster_id, driver, instance, job_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS query_duration_get_offset_ms
FROM e
