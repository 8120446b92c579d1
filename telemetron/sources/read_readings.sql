-- The readings table with its fixed columns, every stored row kept.
SELECT process_id, seq, ts, raw_name, kind, gauge_type, gauge_text, count, p50, p75, p95, p98, p99, p999
FROM readings
