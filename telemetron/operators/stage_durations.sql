-- Trigger, get-batch and get-offset durations of every distinct progress event.
WITH e AS (
    SELECT cluster_id, driver, instance, job_id, query_id, batch_id, seq, ts, num_input_rows,
           COALESCE(input_rows_per_second, CAST('NaN' AS DOUBLE)) AS in_rate,
           COALESCE(processed_rows_per_second, CAST('NaN' AS DOUBLE)) AS out_rate,
           TRY_CAST(json_extract_string(duration_ms, '$.triggerExecution') AS BIGINT) AS trigger_ms,
           TRY_CAST(json_extract_string(duration_ms, '$.getBatch') AS BIGINT) AS get_batch_ms,
           COALESCE(TRY_CAST(json_extract_string(duration_ms, '$.getOffset') AS BIGINT),
                    TRY_CAST(json_extract_string(duration_ms, '$.latestOffset') AS BIGINT)) AS get_offset_ms
    FROM (SELECT DISTINCT * FROM progress)
)
SELECT driver, seq, trigger_ms, get_batch_ms, get_offset_ms FROM e
