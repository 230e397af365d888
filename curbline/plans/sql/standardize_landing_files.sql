WITH raw_rows AS (
    SELECT lines.*, file_name
    FROM (${read_landing_files}) AS lines JOIN landing_files USING (delivery_id)
)
SELECT raw.delivery_id, raw.line_no, datetime, trim(COLUMNS('street_address|city|state'), ' '),
    source
FROM (${standardized_rows})
