WITH windows AS (
    SELECT airport,
        time_bucket(INTERVAL 15 MINUTE,
            datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (${airport_pickups})
    WHERE layout = 'fielded' AND airport IS NOT NULL
)
SELECT airport, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS pickups
FROM windows
GROUP BY ALL
