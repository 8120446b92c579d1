-- Counter and meter counts rebuilt from increments; copies count once.
WITH o AS (
    SELECT DISTINCT process_id, seq, raw_name, kind, value FROM observations
    WHERE kind IN ('counter', 'meter') AND value IS NOT NULL
)
SELECT process_id, raw_name, kind, CAST(SUM(value) AS BIGINT) AS count, CAST(COUNT(*) AS BIGINT) AS n_updates
FROM o GROUP BY process_id, raw_name, kind
