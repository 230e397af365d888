SELECT
    source, datetime::DATE AS pickup_day, airport, count(*) AS pickups,
    count(*) / any_value(total) AS share
FROM (
    SELECT *, count(*) OVER (PARTITION BY source, datetime::DATE) AS total
    FROM (${airport_pickups}))
WHERE airport IS NOT NULL
GROUP BY ALL
