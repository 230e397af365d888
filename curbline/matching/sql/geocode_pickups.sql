WITH records AS (
    SELECT *,
        row_number() OVER () AS row_no,
        regexp_extract(street_address, '(?s) (.*)', 1) AS street,
        try_cast(
            regexp_extract(replace(street_address, '-', ''), '^(\d{1,9}) ', 1) AS BIGINT) AS house
    FROM pickup_archive
), placed AS (
    SELECT records.*, segment_id, x_from, x_to, y_from, y_to,
        if(house_from = house_to, 0.5, (house - house_from) / (house_to::BIGINT - house_from)) AS f
    FROM records LEFT JOIN street_segments AS block
        ON street = street_name
        AND block.city = if(records.city = 'NEW YORK CITY', 'MANHATTAN', records.city)
        AND house BETWEEN house_from AND house_to
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY segment_id) = 1
)
SELECT
    datetime, street_address, city, state, source, segment_id,
    x_from + f * (x_to::BIGINT - x_from) AS x, y_from + f * (y_to::BIGINT - y_from) AS y
FROM placed
