SELECT raw.layout, raw.file_name, raw.pickup_date, raw.pickup_time, * EXCLUDE (raw), concat_ws(',',
    if(datetime IS NULL, 'bad_datetime', NULL),
    if(street_address <> '', NULL, 'no_street'),
    if(city <> '', NULL, 'no_city'),
    if(regexp_full_match(state, '[A-Z][A-Z]'), NULL, 'bad_state')) AS reasons
FROM (${published_records})
WHERE reasons <> ''
