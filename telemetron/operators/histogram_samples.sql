-- Histogram readings as seven SUMMARY samples.
SELECT * FROM {{telemetron.operators.collect_samples}} WHERE kind = 'histogram'
