SELECT
    date_trunc('hour', datetime) AS pickup_hour, city, state, count(*) AS pickups,
    count(DISTINCT source) AS sources, count(DISTINCT nullif(street_address, '')) AS addresses
FROM (${standardize_all_feeds})
WHERE datetime IS NOT NULL
GROUP BY ALL
