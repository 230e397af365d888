SELECT * EXCLUDE (raw), raw.file_name, raw.received_at,
    if(datetime IS NULL, 1, count(*) OVER pickup) AS copies
FROM (${published_records})
WINDOW pickup AS (PARTITION BY datetime, street_address, city, state, source)
QUALIFY datetime IS NULL OR row_number() OVER (pickup ORDER BY raw.received_at, raw.file_name) = 1
