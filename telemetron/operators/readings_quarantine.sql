-- Readings that yield no sample, with the reason.
WITH r AS (
    SELECT DISTINCT process_id, seq, raw_name, kind, gauge_type, gauge_text, count, p50, p75, p95, p98, p99, p999
    FROM readings
),
q AS (
    SELECT process_id, seq, raw_name, kind,
           CASE WHEN kind = 'gauge' THEN
                CASE WHEN gauge_type = 'other' THEN 'gauge_other'
                     WHEN gauge_type IS NULL OR gauge_type = 'null' OR gauge_text IS NULL THEN 'gauge_null'
                     WHEN (CASE WHEN gauge_type = 'number' THEN TRY_CAST(gauge_text AS DOUBLE)
                 WHEN gauge_type = 'boolean' AND gauge_text = 'true' THEN CAST(1 AS DOUBLE)
                 WHEN gauge_type = 'boolean' AND gauge_text = 'false' THEN CAST(0 AS DOUBLE) END) IS NULL THEN 'gauge_unparsable' END
                WHEN kind IN ('counter', 'meter') AND count IS NULL THEN 'count_null' END AS reason
    FROM r
)
SELECT * FROM q WHERE reason IS NOT NULL
