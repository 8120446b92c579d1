-- Per process: latest standard push in (name, labels) order, then the current registry in emission order.
WITH r AS (
    SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY process_id, raw_name, kind ORDER BY seq DESC) = 1
),
slots AS (
    SELECT process_id, raw_name, kind, 0 AS sample_index, CASE WHEN gauge_type = 'number' THEN TRY_CAST(gauge_text AS DOUBLE)
                 WHEN gauge_type = 'boolean' AND gauge_text = 'true' THEN CAST(1 AS DOUBLE)
                 WHEN gauge_type = 'boolean' AND gauge_text = 'false' THEN CAST(0 AS DOUBLE) END AS value FROM r WHERE kind = 'gauge'
    UNION ALL
    SELECT process_id, raw_name, kind, 0, CAST(count AS DOUBLE) FROM r WHERE kind IN ('counter', 'meter')
    UNION ALL
    SELECT process_id, raw_name, kind, q.i,
           (CASE q.i WHEN 0 THEN p50 WHEN 1 THEN p75 WHEN 2 THEN p95 WHEN 3 THEN p98 WHEN 4 THEN p99 ELSE p999 END)
           * (CASE WHEN kind = 'timer' THEN CAST(1 AS DOUBLE) / CAST(1000000000 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END)
    FROM r, (SELECT UNNEST([0, 1, 2, 3, 4, 5]) AS i) q WHERE kind IN ('histogram', 'timer')
    UNION ALL
    SELECT process_id, raw_name, kind, 6, CAST(count AS DOUBLE) FROM r WHERE kind IN ('histogram', 'timer')
),
named AS (
    SELECT *, lower(regexp_replace(regexp_replace(raw_name, '^application[^.]*\.[^.]*\.', ''), '[^a-zA-Z0-9:_]', '_', 'g')) AS base FROM slots WHERE value IS NOT NULL
),
samples AS (
    SELECT process_id, raw_name, kind, sample_index,
           CASE WHEN kind = 'meter' THEN base || '_total' ELSE base END AS family,
           CASE WHEN kind IN ('gauge', 'counter') THEN 'GAUGE' WHEN kind = 'meter' THEN 'COUNTER' ELSE 'SUMMARY' END AS type,
           '' AS help,
           CASE WHEN kind IN ('histogram', 'timer') AND sample_index = 6 THEN base || '_count'
                WHEN kind = 'meter' THEN base || '_total' ELSE base END AS name,
           CASE WHEN kind IN ('histogram', 'timer') AND sample_index < 6
                THEN ['0.5', '0.75', '0.95', '0.98', '0.99', '0.999'][sample_index + 1] END AS quantile,
           value
    FROM named
),
std AS (
    SELECT * FROM jvm_samples j
    WHERE push_seq = (SELECT MAX(push_seq) FROM jvm_samples j2 WHERE j2.process_id = j.process_id)
),
parts AS (
    SELECT process_id, 0 AS part_rank, 'standard' AS part, family, type, name,
           CASE WHEN label_name IS NOT NULL THEN label_name || '=' || COALESCE(label_value, '') END AS labels,
           CAST(NULL AS VARCHAR) AS quantile, value, NULL AS k_rank, CAST(NULL AS VARCHAR) AS raw_name,
           NULL AS sample_index
    FROM std
    UNION ALL
    SELECT process_id, 1, 'registry', family, type, name, NULL, quantile, value,
           CASE kind WHEN 'gauge' THEN 0 WHEN 'counter' THEN 1 WHEN 'histogram' THEN 2 WHEN 'timer' THEN 3 ELSE 4 END,
           raw_name, sample_index
    FROM samples
)
SELECT process_id,
       CAST(row_number() OVER (PARTITION BY process_id ORDER BY part_rank, CASE WHEN part_rank = 0 THEN name END NULLS FIRST, labels NULLS FIRST,
                                k_rank, raw_name, sample_index) AS INTEGER) AS position,
       part, family, type, name, labels, quantile, value
FROM parts
