SELECT * EXCLUDE (raw) FROM (${published_records})
