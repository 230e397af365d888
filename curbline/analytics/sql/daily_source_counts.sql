-- Archived pickups per company and day.
SELECT source, datetime::DATE AS pickup_day, count(*) AS pickups
FROM pickup_archive
WHERE datetime IS NOT NULL
GROUP BY ALL
