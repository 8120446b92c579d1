-- Stages of streaming batches: total, 95th percentile and share of the trigger time.
WITH e AS (SELECT DISTINCT driver, query_id, seq, duration_ms FROM progress),
d AS (
    SELECT driver, query_id, stage, TRY_CAST(json_extract_string(duration_ms, '$.triggerExecution') AS BIGINT) AS trig,
           COALESCE(TRY_CAST(json_extract_string(duration_ms, '$.' || stage) AS BIGINT),
                    CASE WHEN stage = 'getOffset'
                         THEN TRY_CAST(json_extract_string(duration_ms, '$.latestOffset') AS BIGINT) END) AS ms
    FROM e, (VALUES ('addBatch'), ('getBatch'), ('getOffset'), ('queryPlanning'), ('walCommit')) s(stage)
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY driver, query_id, stage ORDER BY ms) AS place,
           count(*) OVER (PARTITION BY driver, query_id, stage) AS n
    FROM d WHERE ms IS NOT NULL
)
SELECT driver, query_id, stage, count(*) AS batches, CAST(sum(ms) AS BIGINT) AS total_ms,
       min(CASE WHEN 100 * place >= 95 * n THEN ms END) AS p95_ms,
       sum(CASE WHEN trig IS NOT NULL THEN ms END) / NULLIF(CAST(sum(trig) AS DOUBLE), 0) AS share
FROM r GROUP BY driver, query_id, stage
