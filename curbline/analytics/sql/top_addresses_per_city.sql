SELECT
    city, state,
    (row_number() OVER (town ORDER BY count(*) DESC, street_address))::INT AS address_rank,
    street_address, count(*) AS pickups, count(*) / sum(count(*)) OVER town AS share
FROM pickup_archive
WHERE street_address <> '' AND city <> ''
GROUP BY city, state, street_address
WINDOW town AS (PARTITION BY city, state)
QUALIFY address_rank <= 10
