WITH words AS (
    SELECT pick_up_address, unnest(all_words) AS code, generate_subscripts(all_words, 1) AS word_no
    FROM (
        SELECT DISTINCT
            pick_up_address, regexp_extract_all(upper(pick_up_address), '[A-Z0-9]+') AS all_words
        FROM pickups_freetext)
), found AS (
    SELECT pick_up_address, arg_min(code, word_no) AS code, count(DISTINCT code) AS codes
    FROM words JOIN place_codes USING (code)
    GROUP BY ALL
)
SELECT
    pick_up_address, code, place_name, street_address, city, state,
    coalesce(codes, 0)::INT AS codes_found
FROM pickups_freetext LEFT JOIN found USING (pick_up_address) LEFT JOIN place_codes USING (code)
