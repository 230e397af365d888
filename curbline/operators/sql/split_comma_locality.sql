WITH resolved AS (
    SELECT pick_up_address, city_state, string_split(CASE
        WHEN regexp_matches(city_state, 'QU$|QUEENS$') THEN 'QUEENS, NY'
        WHEN regexp_matches(city_state, 'BX$|NX$|ONC$') THEN 'BRONX, NY'
        WHEN regexp_matches(city_state, 'BK$|LYN') THEN 'BROOKLYN, NY'
        WHEN regexp_matches(city_state, 'SI$') THEN 'STATEN ISLAND, NY'
        WHEN regexp_matches(city_state, 'NYC$|YORK') THEN 'NEW YORK CITY, NY'
        WHEN regexp_matches(city_state, 'YONK') THEN 'YONKERS, NY'
        ELSE city_state END, ',') AS parts
    FROM (${split_street_locality})
)
SELECT
    pick_up_address,
    city_state,
    trim(parts[1], ' ') AS city,
    regexp_replace(trim(parts[2], ' '), '^LI$', 'NY') AS state
FROM resolved
