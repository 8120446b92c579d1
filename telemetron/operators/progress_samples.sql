-- Nine typed, named samples per grouping key with fixed help texts.
WITH e AS (
    SELECT cluster_id, driver, instance, job_id, query_id, batch_id, seq, ts, num_input_rows,
           COALESCE(input_rows_per_second, CAST('NaN' AS DOUBLE)) AS in_rate,
           COALESCE(processed_rows_per_second, CAST('NaN' AS DOUBLE)) AS out_rate,
           TRY_CAST(json_extract_string(duration_ms, '$.triggerExecution') AS BIGINT) AS trigger_ms,
           TRY_CAST(json_extract_string(duration_ms, '$.getBatch') AS BIGINT) AS get_batch_ms,
           COALESCE(TRY_CAST(json_extract_string(duration_ms, '$.getOffset') AS BIGINT),
                    TRY_CAST(json_extract_string(duration_ms, '$.latestOffset') AS BIGINT)) AS get_offset_ms
    FROM progress
),
m AS (SELECT cluster_id, driver, instance, job_id, CAST(COUNT(*) AS BIGINT) AS batches_total,
       CAST(COALESCE(SUM(num_input_rows), 0) AS BIGINT) AS input_rows_total,
       CAST(COUNT_IF(num_input_rows > 0) AS BIGINT) AS completed_non_empty_jobs,
       arg_max(num_input_rows, seq) AS num_input_rows_for_job,
       arg_max(in_rate, seq) AS input_rows_per_second,
       arg_max(out_rate, seq) AS processed_rows_per_second,
       COALESCE(arg_max(trigger_ms, seq) FILTER (WHERE trigger_ms IS NOT NULL), 0) AS query_duration_ms,
       COALESCE(arg_max(get_batch_ms, seq) FILTER (WHERE get_batch_ms IS NOT NULL), 0) AS query_duration_get_batch_ms,
       COALESCE(arg_max(get_offset_ms, seq) FILTER (WHERE get_offset_ms IS NOT NULL), 0) AS query_duration_get_offset_ms FROM e GROUP BY cluster_id, driver, instance, job_id)
SELECT cluster_id, driver, instance, job_id, 'spark_structured_streaming_batches_total' AS name, 'COUNTER' AS type, 'Total number of batches.' AS help, CAST(batches_total AS DOUBLE) AS value FROM m
UNION ALL SELECT cluster_id, driver, instance, job_id, 'spark_structured_streaming_completed_non_empty_jobs' AS name, 'COUNTER' AS type, 'Total number of non-zero jobs.' AS help, CAST(completed_non_empty_jobs AS DOUBLE) AS value FROM m
UNION ALL SELECT cluster_id, driver, instance, job_id, 'spark_structured_streaming_input_rows_total' AS name, 'COUNTER' AS type, 'Total number of input events.' AS help, CAST(input_rows_total AS DOUBLE) AS value FROM m
UNION ALL SELECT cluster_id, driver, instance, job_id, 'spark_structured_streaming_num_input_rows_for_job' AS name, 'GAUGE' AS type, 'Input rows fetched per job' AS help, CAST(num_input_rows_for_job AS DOUBLE) AS value FROM m
UNION ALL SELECT cluster_id, driver, instance, job_id, 'spark_structured_streaming_input_rows_per_second' AS name, 'GAUGE' AS type, 'Input rows fetched per second' AS help, CAST(input_rows_per_second AS DOUBLE) AS value FROM m
UNION ALL SELECT cluster_id, driver, instance, job_id, 'spark_structured_streaming_processed_rows_per_second' AS name, 'GAUGE' AS type, 'Rows processed per second' AS help, CAST(processed_rows_per_second AS DOUBLE) AS value FROM m
UNION ALL SELECT cluster_id, driver, instance, job_id, 'spark_structured_streaming_query_duration_ms' AS name, 'GAUGE' AS type, 'Total duration.' AS help, CAST(query_duration_ms AS DOUBLE) AS value FROM m
UNION ALL SELECT cluster_id, driver, instance, job_id, 'spark_structured_streaming_query_duration_get_batch_ms' AS name, 'GAUGE' AS type, 'Duration to get batch in ms.' AS help, CAST(query_duration_get_batch_ms AS DOUBLE) AS value FROM m
UNION ALL SELECT cluster_id, driver, instance, job_id, 'spark_structured_streaming_query_duration_get_offset_ms' AS name, 'GAUGE' AS type, 'Duration to get offset in ms.' AS help, CAST(query_duration_get_offset_ms AS DOUBLE) AS value FROM m
