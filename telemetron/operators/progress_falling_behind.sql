-- Per grouping key and query: batches whose known input rate exceeded their processing rate.
WITH e AS (
    SELECT DISTINCT cluster_id, driver, instance, job_id, query_id, seq,
           COALESCE(input_rows_per_second, CAST('NaN' AS DOUBLE)) AS i,
           COALESCE(processed_rows_per_second, CAST('NaN' AS DOUBLE)) AS o
    FROM progress
),
b AS (SELECT *, NOT isnan(i) AND NOT isnan(o) AND i > o AS behind FROM e)
SELECT cluster_id, driver, instance, job_id, query_id,
       CAST(COUNT(*) AS BIGINT) AS batches,
       CAST(COUNT_IF(behind) AS BIGINT) AS batches_behind,
       COUNT_IF(behind) / COUNT(*) AS behind_share,
       MAX(CASE WHEN behind AND o > 0 THEN i / o END) AS worst_ratio,
       MAX(CASE WHEN behind THEN seq END) AS last_behind_seq
FROM b GROUP BY cluster_id, driver, instance, job_id, query_id
