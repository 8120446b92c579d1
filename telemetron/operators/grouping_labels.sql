-- Configured grouping labels per process with their defaults.
SELECT process_id, COALESCE(driver, 'undefined') AS driver, COALESCE(cluster_id, 'undefined') AS cluster_id, job_id
FROM processes
