-- Every delivery with its cleaned header names, layout and status.
WITH headers AS (
    SELECT delivery_id, [replace(upper(trim(f, ' ')), ' ', '_') FOR f IN fields] AS names
    FROM (${delivered_lines})
    WHERE line_no = 0
)
SELECT
    delivery_id, file_name, received_at, names,
    CASE
        WHEN names @> ['DATE', 'TIME', 'STATE', 'PUFROM', 'ADDRESS', 'STREET'] THEN 'fielded'
        WHEN names @> ['DATE', 'TIME', 'PICK_UP_ADDRESS'] THEN 'freetext'
        WHEN names @> ['DATE', 'TIME', 'STREET_ADDRESS', 'CITY_STATE']
        THEN 'citystate' END AS layout,
    CASE
        WHEN names IS NULL THEN 'empty'
        WHEN list_unique(names) < len(names) THEN 'duplicate_column'
        WHEN layout IS NULL THEN 'unknown_layout'
        ELSE 'ok' END AS status
FROM landing_files LEFT JOIN headers USING (delivery_id)
