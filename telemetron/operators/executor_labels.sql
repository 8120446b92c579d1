-- Executor label per process from its lowest-seq YARN-style gauge.
WITH exec AS (
    SELECT process_id, arg_min(executor, seq) AS executor
    FROM (SELECT process_id, seq, CASE WHEN raw_name LIKE 'application%' THEN NULLIF(regexp_extract(raw_name, '^application[^.]*\.([^.]*)', 1), '') END AS executor FROM readings WHERE kind = 'gauge')
    WHERE executor IS NOT NULL GROUP BY process_id
)
SELECT process_id, executor FROM exec
