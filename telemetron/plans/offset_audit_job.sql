-- Gaps and overlaps between the offsets of neighbouring batches, per source partition.
WITH e AS (
    SELECT DISTINCT driver, query_id, seq, ts, CAST(regexp_replace(sources, ': NaN', ': null', 'g') AS JSON) AS sources FROM progress
),
s AS (
    SELECT * EXCLUDE (sources), CAST(i AS INTEGER) AS source,
           CAST(CAST(json_extract_string(sources, '$[' || i || '].start_offset') AS JSON) AS MAP(VARCHAR, MAP(VARCHAR, BIGINT))) AS starts,
           CAST(CAST(json_extract_string(sources, '$[' || i || '].end_offset') AS JSON) AS MAP(VARCHAR, MAP(VARCHAR, BIGINT))) AS ends
    FROM (SELECT *, UNNEST(range(CAST(json_array_length(sources) AS BIGINT))) AS i FROM e)
),
t AS (SELECT *, UNNEST(map_keys(ends)) AS topic FROM s),
p AS (SELECT *, UNNEST(map_keys(ends[topic])) AS partition FROM t),
j AS (
    SELECT *, ends[topic][partition] AS final,
           starts[topic][partition] - lag(ends[topic][partition]) OVER (PARTITION BY driver, query_id, source, topic, partition ORDER BY ts, seq) AS jump
    FROM p
)
SELECT driver, query_id, source, topic, CAST(partition AS INTEGER) AS partition, COUNT(*) AS batches,
       COUNT_IF(jump > 0) AS gaps, COALESCE(SUM(jump) FILTER (WHERE jump > 0), 0) AS skipped_rows,
       COUNT_IF(jump < 0) AS overlaps, COALESCE(-SUM(jump) FILTER (WHERE jump < 0), 0) AS reread_rows,
       arg_max(final, (ts, seq)) AS last_offset
FROM j GROUP BY driver, query_id, source, topic, partition
