WITH in_force AS (
    SELECT file_name, delivery_id
    FROM (${delivered_headers})
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY file_name ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT file_name, line_no, delivery_id, datetime, street_address, city, state, source
FROM in_force JOIN (${standardize_landing_files}) USING (delivery_id)
