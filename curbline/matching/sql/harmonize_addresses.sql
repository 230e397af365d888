WITH addresses AS (
    SELECT
        street_address, city, state, count(*) AS pickups,
        translate(upper(street_address), '-.,', '') AS t
    FROM pickup_archive
    WHERE street_address <> ''
    GROUP BY ALL
), matched AS (
    SELECT
        * EXCLUDE (t, words),
        ${words_with_street_ordinals} AS match_street,
        if(city = 'NEW YORK CITY', 'MANHATTAN', city) AS match_city
    FROM (SELECT *, ${text_standard_tokens} AS words FROM addresses)
), weighed AS (
    SELECT *, sum(pickups) OVER (PARTITION BY street_address, match_city, state) AS uses
    FROM matched
)
SELECT
    * EXCLUDE (uses),
    (sum(pickups) OVER place)::BIGINT AS place_pickups,
    first_value(street_address) OVER (place ORDER BY uses DESC, street_address) AS preferred_street
FROM weighed
WINDOW place AS (PARTITION BY match_street, match_city, state)
