WITH records AS (SELECT *, ${row_street} AS street FROM pickup_archive),
by_address AS (
    SELECT DISTINCT ON (street_address) street_address, city AS address_city
    FROM records WHERE city <> '' AND street_address <> ''
    GROUP BY street_address, city ORDER BY count(*) DESC, city
), by_street AS (
    SELECT DISTINCT ON (street) street, city AS street_city
    FROM records WHERE city <> '' AND street <> ''
    GROUP BY street, city ORDER BY count(*) DESC, city
)
SELECT
    datetime, street_address, coalesce(nullif(city, ''), address_city, street_city, city) AS city,
    state, source,
    CASE
        WHEN records.city <> '' THEN 'given'
        WHEN address_city IS NOT NULL THEN 'address'
        WHEN street_city IS NOT NULL THEN 'street'
        ELSE 'none' END AS basis
FROM records LEFT JOIN by_address USING (street_address) LEFT JOIN by_street USING (street)
