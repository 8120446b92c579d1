-- Converted registry samples with their process's grouping labels.
WITH r AS (
    SELECT DISTINCT process_id, seq, raw_name, kind, gauge_type, gauge_text, count, p50, p75, p95, p98, p99, p999
    FROM readings
),
slots AS (
    SELECT process_id, seq, raw_name, kind, 0 AS sample_index, CASE WHEN gauge_type = 'number' THEN TRY_CAST(gauge_text AS DOUBLE)
                 WHEN gauge_type = 'boolean' AND gauge_text = 'true' THEN CAST(1 AS DOUBLE)
                 WHEN gauge_type = 'boolean' AND gauge_text = 'false' THEN CAST(0 AS DOUBLE) END AS value FROM r WHERE kind = 'gauge'
    UNION ALL
    SELECT process_id, seq, raw_name, kind, 0, CAST(count AS DOUBLE) FROM r WHERE kind IN ('counter', 'meter')
    UNION ALL
    SELECT process_id, seq, raw_name, kind, q.i,
           (CASE q.i WHEN 0 THEN p50 WHEN 1 THEN p75 WHEN 2 THEN p95 WHEN 3 THEN p98 WHEN 4 THEN p99 ELSE p999 END)
           * (CASE WHEN kind = 'timer' THEN CAST(1 AS DOUBLE) / CAST(1000000000 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END)
    FROM r, (SELECT UNNEST([0, 1, 2, 3, 4, 5]) AS i) q WHERE kind IN ('histogram', 'timer')
    UNION ALL
    SELECT process_id, seq, raw_name, kind, 6, CAST(count AS DOUBLE) FROM r WHERE kind IN ('histogram', 'timer')
),
named AS (
    SELECT *, lower(regexp_replace(regexp_replace(raw_name, '^application[^.]*\.[^.]*\.', ''), '[^a-zA-Z0-9:_]', '_', 'g')) AS base FROM slots WHERE value IS NOT NULL
),
samples AS (
    SELECT process_id, seq, raw_name, kind, sample_index,
           CASE WHEN kind = 'meter' THEN base || '_total' ELSE base END AS family,
           CASE WHEN kind IN ('gauge', 'counter') THEN 'GAUGE' WHEN kind = 'meter' THEN 'COUNTER' ELSE 'SUMMARY' END AS type,
           '' AS help,
           CASE WHEN kind IN ('histogram', 'timer') AND sample_index = 6 THEN base || '_count'
                WHEN kind = 'meter' THEN base || '_total' ELSE base END AS name,
           CASE WHEN kind IN ('histogram', 'timer') AND sample_index < 6
                THEN ['0.5', '0.75', '0.95', '0.98', '0.99', '0.999'][sample_index + 1] END AS quantile,
           value
    FROM named
)
, exec AS (
    SELECT process_id, arg_min(executor, seq) AS executor
    FROM (SELECT process_id, seq, CASE WHEN raw_name LIKE 'application%' THEN NULLIF(regexp_extract(raw_name, '^application[^.]*\.([^.]*)', 1), '') END AS executor FROM readings WHERE kind = 'gauge')
    WHERE executor IS NOT NULL GROUP BY process_id
),
inst AS (
    SELECT process_id, arg_min(address, ordinal) FILTER (WHERE site_local) AS instance
    FROM (SELECT process_id, ordinal, address, CASE WHEN regexp_full_match(address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') THEN
            CAST(split_part(address, '.', 1) AS INTEGER) <= 255 AND CAST(split_part(address, '.', 2) AS INTEGER) <= 255
            AND CAST(split_part(address, '.', 3) AS INTEGER) <= 255 AND CAST(split_part(address, '.', 4) AS INTEGER) <= 255
            AND (CAST(split_part(address, '.', 1) AS INTEGER) = 10
                 OR (CAST(split_part(address, '.', 1) AS INTEGER) = 172 AND CAST(split_part(address, '.', 2) AS INTEGER) BETWEEN 16 AND 31)
                 OR (CAST(split_part(address, '.', 1) AS INTEGER) = 192 AND CAST(split_part(address, '.', 2) AS INTEGER) = 168))
       ELSE regexp_matches(lower(address), '^fe[c-f][0-9a-f]:') END AS site_local FROM addresses)
    GROUP BY process_id
),
ids AS (
    SELECT process_id FROM processes UNION SELECT process_id FROM inst UNION SELECT process_id FROM exec
),
labels AS (
    SELECT ids.process_id, COALESCE(p.driver, 'undefined') AS driver, COALESCE(p.cluster_id, 'undefined') AS cluster_id,
           p.job_id, inst.instance, exec.executor
    FROM ids LEFT JOIN processes p USING (process_id) LEFT JOIN inst USING (process_id) LEFT JOIN exec USING (process_id)
)
SELECT s.process_id, s.seq, s.sample_index, s.name, s.quantile, s.value,
       COALESCE(l.driver, 'undefined') AS driver, COALESCE(l.cluster_id, 'undefined') AS cluster_id,
       l.job_id, l.instance, l.executor
FROM samples s LEFT JOIN labels l USING (process_id)
