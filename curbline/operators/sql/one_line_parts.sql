-- The rows of one_line, whose address is t, with found_street, found_city and found_state.
WITH located AS (
    SELECT
        * REPLACE (regexp_replace(t, '[[:punct:]]', '', 'g') AS t),
        ${text_suffix_city} AS suffix_city,
        ${text_suffix_state} AS found_state
    FROM one_line
), measured AS (
    SELECT *, coalesce(${text_street_end}, length(t)) AS cut, CASE strpos(t, found_state)
        WHEN 0 THEN left(t, -2)
        WHEN 1 THEN left(t, -1)
        ELSE left(t, strpos(t, found_state) - 2) END AS through_city
    FROM located
), divided AS (
    SELECT
        * REPLACE (left(t, cut) AS t),
        coalesce(suffix_city,
            if(length(found_state) = 2, through_city[cut + 1:], NULL)) AS found_city
    FROM measured
)
SELECT *, ${text_from_house_number} AS found_street FROM divided
