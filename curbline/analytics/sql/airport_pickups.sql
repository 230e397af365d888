-- The dated rows of the three feeds with their airport, if any.
WITH coded AS (
    SELECT layout, source, datetime, CASE layout
        WHEN 'fielded' THEN regexp_extract(upper(state), '^ *(JFK|LGA|LAG|EWR|NWK|HPN|TEB|ISP)', 1)
        WHEN 'citystate'
        THEN regexp_extract(upper(city_state), '^ *(JFK|LAG|NWK|WEA|TTB|MCA|BDL|NBG) *$', 1)
        ELSE [
            k FOR k IN ['JFK', 'LGA ', 'LA GUA', 'NWK', 'EWR', 'HPN']
            IF contains(upper(trim(pick_up_address, ' ')), k)
        ][1] END AS code
    FROM (${dated_feed_rows})
    WHERE datetime IS NOT NULL
)
SELECT *, coalesce(MAP {
    'LAG': 'LGA', 'LGA ': 'LGA', 'LA GUA': 'LGA', 'NWK': 'EWR', 'WEA': 'HPN', 'TTB': 'TEB',
    'MCA': 'ISP'
}[code], nullif(code, '')) AS airport
FROM coded
