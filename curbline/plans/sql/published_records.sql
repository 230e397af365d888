-- The three feeds' standard records as they are published, each with its raw row.
SELECT raw, datetime, trim(COLUMNS('street_address|city|state'), ' '), source FROM (${feed_records})
