-- Meter readings as COUNTER samples named <name>_total.
SELECT * FROM {{telemetron.operators.collect_samples}} WHERE kind = 'meter'
