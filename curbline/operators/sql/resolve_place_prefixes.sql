WITH feed AS (${clean_fielded_addresses}),
longest AS (
    SELECT t, place_codes.*
    FROM (SELECT DISTINCT t FROM feed) JOIN place_codes ON code <> '' AND starts_with(t, code)
    QUALIFY row_number() OVER (PARTITION BY t ORDER BY length(code) DESC) = 1
)
SELECT
    t AS state_text,
    code,
    if(code IS NULL, feed.street_address, longest.street_address) AS street_address,
    if(code IS NULL, feed.city, longest.city) AS city,
    if(code IS NULL, t, longest.state) AS state
FROM feed LEFT JOIN longest USING (t)
