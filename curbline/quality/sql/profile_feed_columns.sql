WITH fields(layout, names) AS (VALUES
    ('fielded', ['pickup_date', 'pickup_time', 'state', 'pu_from', 'address', 'street']),
    ('freetext', ['pickup_date', 'pickup_time', 'pick_up_address']),
    ('citystate', ['pickup_date', 'pickup_time', 'street_address', 'city_state'])
), cells AS (
    SELECT layout, column_name, file_name, raw, nullif(upper(trim(raw, ' ')), '') AS cleaned
    FROM (${raw_feed_rows}) UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (COLUMNS(* EXCLUDE (layout, file_name, received_at))))
), counted AS (
    SELECT *, count(cleaned) OVER (PARTITION BY layout, column_name, cleaned) AS uses FROM cells
)
SELECT
    layout, column_name,
    count(file_name) AS row_count,
    count(file_name) - count(raw) AS null_count,
    count(raw) - count(cleaned) AS blank_count,
    count(cleaned) FILTER (raw <> trim(raw, ' ')) AS padded_count,
    max(length(raw))::INT AS max_length,
    count(DISTINCT cleaned) AS distinct_count,
    first(cleaned ORDER BY uses DESC, cleaned) AS top_value,
    coalesce(max(uses), 0) AS top_count
FROM (SELECT layout, unnest(names) AS column_name FROM fields)
LEFT JOIN counted USING (layout, column_name)
GROUP BY ALL
