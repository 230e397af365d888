SELECT
    source, date_trunc('hour', datetime) AS pickup_hour,
    count(*) FILTER (received_at <= datetime + INTERVAL 168 HOUR) AS on_time_pickups,
    count(*) FILTER (received_at > datetime + INTERVAL 168 HOUR) AS late_pickups
FROM (${dated_feed_rows})
WHERE datetime IS NOT NULL
GROUP BY ALL
