-- Standard JVM samples with their process's grouping labels.
WITH exec AS (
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
SELECT s.process_id, s.push_seq, s.name, s.label_value, s.value,
       COALESCE(l.driver, 'undefined') AS driver, COALESCE(l.cluster_id, 'undefined') AS cluster_id,
       l.job_id, l.instance, l.executor
FROM jvm_samples s LEFT JOIN labels l USING (process_id)
