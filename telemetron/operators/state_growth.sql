-- Rows of streaming state per query and day.
WITH e AS (SELECT DISTINCT driver, query_id, seq, ts, state_operators FROM progress),
o AS (
    SELECT driver, query_id, seq, CAST(ts AS DATE) AS day, unnest(CAST(state_operators AS JSON[])) AS op FROM e
),
s AS (
    SELECT driver, query_id, seq, day,
           CAST(sum(COALESCE(TRY_CAST(op->>'num_rows_total' AS BIGINT), 0)) AS BIGINT) AS n_rows,
           CAST(sum(COALESCE(TRY_CAST(op->>'num_rows_updated' AS BIGINT), 0)) AS BIGINT) AS updated
    FROM o GROUP BY ALL
),
d AS (
    SELECT driver, query_id, day, count(*) AS events, max_by(n_rows, seq) AS state_rows, max(n_rows) AS max_state_rows,
           CAST(sum(updated) AS BIGINT) AS updated_rows
    FROM s GROUP BY driver, query_id, day
)
SELECT *, state_rows - lag(state_rows) OVER (PARTITION BY driver, query_id ORDER BY day) AS growth FROM d
