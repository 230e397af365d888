WITH versions AS (
    SELECT file_name, any_value(delivery_id) AS delivery_id
    FROM landing_files
    GROUP BY file_name, csv_text
)
SELECT * EXCLUDE (delivery_id) FROM versions JOIN (${standardize_landing_files}) USING (delivery_id)
