-- The current registry: each metric's highest-seq reading.
SELECT process_id, raw_name, kind, seq, ts, gauge_type, gauge_text, count, p50, p75, p95, p98, p99, p999
FROM readings
QUALIFY row_number() OVER (PARTITION BY process_id, raw_name, kind ORDER BY seq DESC) = 1
