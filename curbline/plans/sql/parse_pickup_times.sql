SELECT layout, pickup_date, pickup_time, datetime FROM (${dated_feed_rows})
