-- Share of its running time that each process spends in each garbage collector.
WITH s AS (
    SELECT process_id, label_value AS gc, ts, value, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev
    FROM jvm_samples WHERE name = 'jvm_gc_collection_seconds_sum' AND NOT isnan(value)
    WINDOW w AS (PARTITION BY process_id, label_value ORDER BY ts, push_seq)
),
t AS (
    SELECT *, CASE WHEN value >= prev THEN value - prev WHEN value < prev THEN value END AS spent,
           (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS passed
    FROM s
),
g AS (
    SELECT process_id, gc, count(*) AS pushes, COALESCE(sum(spent), 0) AS gc_seconds,
           (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds,
           max(CASE WHEN passed > 0 THEN spent / passed END) AS worst_share
    FROM t GROUP BY process_id, gc
)
SELECT process_id, gc, pushes, gc_seconds, seconds, gc_seconds / NULLIF(seconds, 0) AS share, worst_share FROM g
