-- Duration of each streaming query's batches by their rows, and how close its busiest hour came to its limit.
WITH e AS (
    SELECT DISTINCT driver, query_id, seq, ts, num_input_rows AS n_rows, TRY_CAST(json_extract_string(duration_ms, '$.triggerExecution') AS BIGINT) AS ms
    FROM progress
),
fit AS (
    SELECT driver, query_id, COUNT(ms) AS batches, COUNT(DISTINCT n_rows) FILTER (WHERE ms IS NOT NULL) > 1 AS rows_vary, COUNT(DISTINCT ms) > 1 AS ms_vary,
           regr_slope(ms, n_rows) AS slope, regr_intercept(ms, n_rows) AS intercept, regr_r2(ms, n_rows) AS fit_r2
    FROM e GROUP BY ALL
),
peaks AS (
    SELECT driver, query_id, MAX(n) / 3600 AS peak
    FROM (SELECT driver, query_id, date_trunc('hour', ts) AS hour, SUM(n_rows) AS n FROM e GROUP BY ALL) GROUP BY ALL
),
r AS (
    SELECT driver, query_id, batches, CASE WHEN rows_vary THEN intercept END AS overhead_ms, CASE WHEN rows_vary THEN slope END AS ms_per_row,
           CASE WHEN rows_vary AND ms_vary THEN fit_r2 END AS r2,
           CASE WHEN rows_vary AND ms_vary AND slope > 0 THEN 1000 / slope END AS max_rows_per_second, peak AS peak_rows_per_second
    FROM fit JOIN peaks USING (driver, query_id)
)
SELECT *, peak_rows_per_second / max_rows_per_second AS load FROM r
