-- Site-local (private) classification of every address.
SELECT address, CASE WHEN regexp_full_match(address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') THEN
            CAST(split_part(address, '.', 1) AS INTEGER) <= 255 AND CAST(split_part(address, '.', 2) AS INTEGER) <= 255
            AND CAST(split_part(address, '.', 3) AS INTEGER) <= 255 AND CAST(split_part(address, '.', 4) AS INTEGER) <= 255
            AND (CAST(split_part(address, '.', 1) AS INTEGER) = 10
                 OR (CAST(split_part(address, '.', 1) AS INTEGER) = 172 AND CAST(split_part(address, '.', 2) AS INTEGER) BETWEEN 16 AND 31)
                 OR (CAST(split_part(address, '.', 1) AS INTEGER) = 192 AND CAST(split_part(address, '.', 2) AS INTEGER) = 168))
       ELSE regexp_matches(lower(address), '^fe[c-f][0-9a-f]:') END AS site_local FROM (SELECT DISTINCT address FROM addresses)
