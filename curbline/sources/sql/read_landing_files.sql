WITH bound AS (
    SELECT
        delivery_id, line_no, layout, file_name,
        map(names, list_resize([upper(trim(nullif(f, ''), ' ')) FOR f IN fields], len(names)))
            AS field
    FROM (SELECT * FROM (${delivered_headers}) WHERE status = 'ok')
    JOIN (${delivered_lines}) USING (delivery_id)
    WHERE line_no > 0
)
SELECT
    delivery_id, line_no, layout, split_part(file_name, '_', 1) AS source,
    field['DATE'] AS pickup_date,
    field['TIME'] AS pickup_time,
    if(layout = 'fielded', field['STATE'], NULL) AS state,
    if(layout = 'fielded', field['PUFROM'], NULL) AS pu_from,
    if(layout = 'fielded', field['ADDRESS'], NULL) AS address,
    if(layout = 'fielded', field['STREET'], NULL) AS street,
    if(layout = 'freetext', field['PICK_UP_ADDRESS'], NULL) AS pick_up_address,
    if(layout = 'citystate', field['STREET_ADDRESS'], NULL) AS street_address,
    if(layout = 'citystate', field['CITY_STATE'], NULL) AS city_state
FROM bound
