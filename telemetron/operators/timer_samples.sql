-- Timer readings as seven SUMMARY samples, quantiles in seconds.
SELECT * FROM {{telemetron.operators.collect_samples}} WHERE kind = 'timer'
