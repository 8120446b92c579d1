-- Raw documents parsed, then folded into the nine metrics per grouping key (latest by seq, then doc_id).
WITH r AS (
    SELECT d.*, CASE WHEN json_extract_string(j, '$.Event') IS NOT NULL THEN json_extract(j, '$.progress') ELSE j END AS rep,
           json_extract_string(j, '$.Event') AS event
    FROM (
        SELECT *, CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
        FROM (
            SELECT *, CASE WHEN strpos(body, 'Streaming query made progress: ') > 0
                           THEN substr(body, strpos(body, 'Streaming query made progress: ') + 31) ELSE body END AS txt
            FROM progress_docs
        )
    ) d
),
classified AS (
    SELECT *, CASE WHEN body IS NULL OR trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
                   WHEN j IS NULL THEN 'not_json'
                   WHEN event IS NOT NULL AND event LIKE '%QueryProgressEvent' AND json_type(rep) = 'OBJECT' THEN 'report'
                   WHEN event IS NULL AND json_extract_string(j, '$.id') IS NOT NULL
                        AND json_extract_string(j, '$.batchId') IS NOT NULL THEN 'report'
                   ELSE 'other_event' END AS status
    FROM r
),
typed AS (
    SELECT doc_id, cluster_id, driver, instance, job_id, seq,
           json_extract_string(rep, '$.id') AS query_id,
           json_extract_string(rep, '$.runId') AS run_id,
           CAST(json_extract_string(rep, '$.batchId') AS BIGINT) AS batch_id,
           CAST(json_extract_string(rep, '$.timestamp') AS TIMESTAMPTZ) AS ts,
           COALESCE(TRY_CAST(json_extract_string(rep, '$.numInputRows') AS BIGINT),
                    CAST(list_sum(list_transform(json_extract(rep, '$.sources[*].numInputRows'),
                                                 lambda x: COALESCE(TRY_CAST(x AS BIGINT), 0))) AS BIGINT)) AS num_input_rows,
           COALESCE(TRY_CAST(json_extract_string(rep, '$.inputRowsPerSecond') AS DOUBLE),
                    list_sum(list_transform(json_extract_string(rep, '$.sources[*].inputRowsPerSecond'),
                                            lambda x: COALESCE(TRY_CAST(x AS DOUBLE), CAST('NaN' AS DOUBLE)))),
                    CAST('NaN' AS DOUBLE)) AS input_rows_per_second,
           COALESCE(TRY_CAST(json_extract_string(rep, '$.processedRowsPerSecond') AS DOUBLE),
                    list_sum(list_transform(json_extract_string(rep, '$.sources[*].processedRowsPerSecond'),
                                            lambda x: COALESCE(TRY_CAST(x AS DOUBLE), CAST('NaN' AS DOUBLE)))),
                    CAST('NaN' AS DOUBLE)) AS processed_rows_per_second,
           TRY_CAST(json_extract_string(rep, '$.durationMs.triggerExecution') AS BIGINT) AS trigger_ms,
           TRY_CAST(json_extract_string(rep, '$.durationMs.getBatch') AS BIGINT) AS get_batch_ms,
           COALESCE(TRY_CAST(json_extract_string(rep, '$.durationMs.getOffset') AS BIGINT),
                    TRY_CAST(json_extract_string(rep, '$.durationMs.latestOffset') AS BIGINT)) AS get_offset_ms
    FROM classified WHERE status = 'report'
)
SELECT cluster_id, driver, instance, job_id,
       CAST(COUNT(*) AS BIGINT) AS batches_total,
       CAST(COALESCE(SUM(num_input_rows), 0) AS BIGINT) AS input_rows_total,
       CAST(COUNT_IF(num_input_rows > 0) AS BIGINT) AS completed_non_empty_jobs,
       arg_max(num_input_rows, (seq, doc_id)) AS num_input_rows_for_job,
       arg_max(input_rows_per_second, (seq, doc_id)) AS input_rows_per_second,
       arg_max(processed_rows_per_second, (seq, doc_id)) AS processed_rows_per_second,
       COALESCE(arg_max(trigger_ms, (seq, doc_id)) FILTER (WHERE trigger_ms IS NOT NULL), 0) AS query_duration_ms,
       COALESCE(arg_max(get_batch_ms, (seq, doc_id)) FILTER (WHERE get_batch_ms IS NOT NULL), 0) AS query_duration_get_batch_ms,
       COALESCE(arg_max(get_offset_ms, (seq, doc_id)) FILTER (WHERE get_offset_ms IS NOT NULL), 0) AS query_duration_get_offset_ms
FROM typed GROUP BY cluster_id, driver, instance, job_id
