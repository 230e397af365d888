SELECT file_name, received_at, street_address, city_state, datetime
FROM (${dated_feed_rows})
WHERE layout = 'citystate'
