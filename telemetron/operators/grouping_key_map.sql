-- The grouping-key map of each configured process, one row per present label.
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
entries AS (
    SELECT p.process_id, 'driver' AS label, COALESCE(p.driver, 'undefined') AS value FROM processes p
    UNION ALL SELECT p.process_id, 'cluster_id', COALESCE(p.cluster_id, 'undefined') FROM processes p
    UNION ALL SELECT p.process_id, 'instance', inst.instance FROM processes p JOIN inst USING (process_id)
    UNION ALL SELECT p.process_id, 'job_id', p.job_id FROM processes p
    UNION ALL SELECT p.process_id, 'executor', exec.executor FROM processes p JOIN exec USING (process_id)
),
present AS (SELECT * FROM entries WHERE value IS NOT NULL)
SELECT process_id, label, value, CAST(COUNT(*) OVER (PARTITION BY process_id) AS INTEGER) AS n_labels FROM present
