-- Per process and family: last push holding the family against the process's last push.
WITH fam AS (
    SELECT process_id, family, MAX(push_seq) AS last_push_seq, arg_max(ts, push_seq) AS last_pushed_at
    FROM jvm_samples GROUP BY process_id, family
),
proc AS (
    SELECT process_id, MAX(push_seq) AS process_push_seq, arg_max(ts, push_seq) AS process_pushed_at
    FROM jvm_samples GROUP BY process_id
)
SELECT f.process_id, f.family, f.last_push_seq, f.last_pushed_at, p.process_push_seq, p.process_pushed_at,
       f.last_push_seq < p.process_push_seq AS stale,
       (epoch_us(p.process_pushed_at) - epoch_us(f.last_pushed_at)) / 1e6 AS stale_seconds
FROM fam f JOIN proc p USING (process_id)
