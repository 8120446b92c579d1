-- Per counter or meter series: readings, decreases against the previous arrival, last decrease.
WITH r AS (
    SELECT DISTINCT process_id, raw_name, kind, seq, count FROM readings
    WHERE kind IN ('counter', 'meter') AND count IS NOT NULL
),
p AS (
    SELECT *, lag(count) OVER (PARTITION BY process_id, raw_name, kind ORDER BY seq) AS prev FROM r
)
SELECT process_id, raw_name, kind, CAST(COUNT(*) AS BIGINT) AS n_readings,
       CAST(COUNT_IF(COALESCE(count < prev, false)) AS BIGINT) AS n_decreases,
       MAX(CASE WHEN count < prev THEN seq END) AS last_decrease_seq
FROM p GROUP BY process_id, raw_name, kind
