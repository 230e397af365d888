SELECT
    t AS state_text,
    coalesce(airport[1], street_address) AS street_address,
    coalesce(airport[2], city) AS city,
    coalesce(airport[3], t) AS state
FROM (SELECT *, ${text_prefix_airport} AS airport FROM (${clean_fielded_addresses}))
