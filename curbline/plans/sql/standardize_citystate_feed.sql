SELECT * EXCLUDE (raw) FROM (${feed_records}) WHERE raw.layout = 'citystate'
