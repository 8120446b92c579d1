-- Counter readings as GAUGE samples.
SELECT * FROM {{telemetron.operators.collect_samples}} WHERE kind = 'counter'
