SELECT raw.file_name, raw.received_at, * EXCLUDE (raw) FROM (${published_records})
