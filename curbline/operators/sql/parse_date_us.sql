SELECT pickup_date, ${row_pickup_day} AS pickup_day
FROM (SELECT 'freetext' AS layout, * FROM pickups_freetext)
