-- Hourly batches, input rows and non-empty batches per grouping key.
SELECT cluster_id, driver, instance, job_id, make_timestamp(epoch_us(ts) - (epoch_us(ts) % 3600000000)) AS hour,
       CAST(COUNT(*) AS BIGINT) AS batches, CAST(COALESCE(SUM(num_input_rows), 0) AS BIGINT) AS input_rows,
       CAST(COUNT_IF(num_input_rows > 0) AS BIGINT) AS non_empty_batches
FROM progress GROUP BY ALL
