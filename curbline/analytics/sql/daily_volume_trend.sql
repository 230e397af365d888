WITH days AS (${daily_source_counts}),
history AS (
    SELECT today.*, coalesce(earlier.pickups, 0) AS pickups_then
    FROM (SELECT *, unnest(range(29))::INT AS days_ago FROM days) AS today
    LEFT JOIN days AS earlier
        ON earlier.source = today.source AND earlier.pickup_day = today.pickup_day - days_ago
)
SELECT
    source, pickup_day, pickups,
    avg(pickups_then) FILTER (days_ago < 7) AS week_mean,
    median(pickups_then) FILTER (days_ago IN (7, 14, 21, 28)) AS usual_pickups,
    pickups / nullif(usual_pickups, 0) AS surge_ratio
FROM history
GROUP BY source, pickup_day, pickups
