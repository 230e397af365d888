SELECT pickup_date, ${row_pickup_day} AS pickup_day
FROM (SELECT 'fielded' AS layout, * FROM pickups_fielded)
