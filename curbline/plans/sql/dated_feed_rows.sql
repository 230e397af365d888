-- The raw rows of all three feeds, with their company and wall-clock time.
SELECT *, split_part(file_name, '_', 1) AS source, ${row_pickup_time} AS datetime
FROM (${raw_feed_rows})
