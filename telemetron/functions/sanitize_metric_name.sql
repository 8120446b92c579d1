-- Registry names as lower-case exposition metric names.
SELECT raw_name, lower(regexp_replace(regexp_replace(raw_name, '^application[^.]*\.[^.]*\.', ''), '[^a-zA-Z0-9:_]', '_', 'g')) AS name FROM (SELECT DISTINCT raw_name FROM readings)
