WITH stripped AS (
    SELECT pick_up_address, CASE
        WHEN t LIKE '%,___' THEN regexp_replace(left(t, -4), '[[:punct:]]', '', 'g') || ','
            || regexp_replace(right(t, 3), '[[:punct:]]', '', 'g')
        ELSE regexp_replace(t, '[[:punct:]]', '', 'g') END AS t
    FROM (${clean_one_line_addresses})
), measured AS (
    SELECT *, coalesce(
        nullif(${text_street_end}, length(t)),
        [k - 1 FOR k IN range(1, length(t) + 1) IF t[k] = ' '][if(contains(t, ','), -2, -1)],
        greatest(length(t) - 1, 0)) AS cut
    FROM stripped
)
SELECT pick_up_address, ${text_from_house_number} AS street_address, city_state
FROM (SELECT pick_up_address, t[cut + 1:] AS city_state, left(t, cut) AS t FROM measured)
