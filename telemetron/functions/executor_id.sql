-- Executor id carried by YARN-style registry names.
SELECT raw_name, CASE WHEN raw_name LIKE 'application%' THEN NULLIF(regexp_extract(raw_name, '^application[^.]*\.([^.]*)', 1), '') END AS executor FROM (SELECT DISTINCT raw_name FROM readings)
