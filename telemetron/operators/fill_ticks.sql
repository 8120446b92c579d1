-- Each metric on every one-day tick from its first reading to its process's last tick.
WITH t AS (
    SELECT process_id, raw_name, kind, seq, make_timestamp(epoch_us(ts) - (epoch_us(ts) % 86400000000)) AS tick FROM readings
),
updates AS (
    SELECT process_id, raw_name, kind, tick, MAX(seq) AS seq FROM t GROUP BY process_id, raw_name, kind, tick
),
last_tick AS (SELECT process_id, MAX(tick) AS last_tick FROM t GROUP BY process_id),
spans AS (
    SELECT u.*, lead(tick) OVER (PARTITION BY process_id, raw_name, kind ORDER BY tick) AS next_tick, l.last_tick
    FROM updates u JOIN last_tick l USING (process_id)
)
SELECT process_id, raw_name, kind, g.at AS tick, seq, g.at <> spans.tick AS carried
FROM spans, LATERAL (
    SELECT UNNEST(generate_series(spans.tick, COALESCE(spans.next_tick - INTERVAL 1 DAY, spans.last_tick), INTERVAL 1 DAY)) AS at
) g
