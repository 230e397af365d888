SELECT
    datetime, street_address, coalesce(borough, city) AS city,
    if(borough IS NULL, state, 'NY') AS state, source
FROM (
    SELECT *, CASE
        WHEN city = 'MANHATTAN' OR city LIKE 'NEW YORK%' THEN 'MANHATTAN'
        WHEN city LIKE 'STATEN%ISLAND' THEN 'STATEN ISLAND'
        WHEN city LIKE '%BRONX%' THEN 'BRONX'
        WHEN city LIKE '%BROOKLYN%' THEN 'BROOKLYN'
        WHEN city LIKE '%QUEENS%' THEN 'QUEENS' END AS borough
    FROM pickup_archive
)
