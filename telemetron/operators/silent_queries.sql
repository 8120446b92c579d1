-- Stretches of more than 6 hours without any event of a streaming query.
WITH e AS (SELECT DISTINCT driver, query_id, ts, seq, run_id, batch_id FROM progress),
n AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(run_id) OVER w AS next_run, lead(batch_id) OVER w AS next_batch
    FROM e WINDOW w AS (PARTITION BY driver, query_id ORDER BY ts, seq)
),
u AS (SELECT *, COALESCE(next_ts, (SELECT max(ts) FROM progress)) AS until FROM n)
SELECT driver, query_id, ts AS silent_from, next_ts AS silent_to,
       (epoch_us(until) - epoch_us(ts)) / 1e6 AS seconds,
       next_run <> run_id OR next_batch < batch_id AS restarted
FROM u WHERE until - ts > INTERVAL 6 HOUR
