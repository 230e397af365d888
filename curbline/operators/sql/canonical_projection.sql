SELECT datetime, concat_ws(' ', address, street) AS street_address, pu_from AS city, state, source
FROM (${dated_feed_rows})
WHERE layout = 'fielded'
