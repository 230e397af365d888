SELECT
    raw.layout, raw.file_name,
    count(*) AS row_count,
    count(DISTINCT (datetime, street_address, city, state, source)) AS distinct_records,
    count(*) - count(datetime) AS bad_datetimes,
    count(*) - count(nullif(street_address, '')) AS no_street,
    count(*) - count(nullif(city, '')) AS no_city,
    count(*) - count(*) FILTER (regexp_full_match(state, '[A-Z][A-Z]')) AS bad_states,
    min(datetime) AS first_pickup,
    max(datetime) AS last_pickup
FROM (${published_records})
GROUP BY ALL
