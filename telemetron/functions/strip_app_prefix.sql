-- Registry names without their YARN application id and executor parts.
SELECT raw_name, regexp_replace(raw_name, '^application[^.]*\.[^.]*\.', '') AS stripped FROM (SELECT DISTINCT raw_name FROM readings)
