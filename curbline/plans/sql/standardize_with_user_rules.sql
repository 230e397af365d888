WITH cleaned AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no, layout, datetime, source,
        upper(trim(COLUMNS('^(state|pu_from|.*address|street|city_state)$'), ' '))
    FROM (${dated_feed_rows})
), codes AS (
    SELECT layout, code, [street_address, city, state] AS place, 'place' AS basis
    FROM place_codes, unnest(['fielded', 'freetext', 'citystate']) AS layouts(layout)
    UNION ALL SELECT 'fielded', t, ${text_prefix_airport}, 'airport'
    FROM unnest(['ISP', 'TEB', 'HPN', 'NWK', 'EWR', 'JFK', 'LGA', 'LAG']) AS codes(t)
    UNION ALL SELECT 'freetext', t, ${text_prefix_airport}, 'airport'
    FROM unnest(['JFK', 'LGA', 'NWK', 'EWR', 'HPN']) AS codes(t)
    UNION ALL SELECT 'citystate', t, [${text_code_street}, locality[:-4], locality[-2:]], 'airport'
    FROM (
        SELECT t, ${text_with_code_localities} AS locality
        FROM unnest(['LAG', 'JFK', 'NWK', 'BDL', 'WEA', 'TTB', 'MCA', 'NBG']) AS codes(t))
), searched AS (
    SELECT row_no, layout, regexp_extract_all(CASE layout
        WHEN 'fielded' THEN state
        WHEN 'citystate' THEN city_state
        ELSE regexp_replace(
            replace(pick_up_address, '_', ' '), '\bLA[^A-Z0-9]+GUARDIA\b', 'LGA', 'g') END,
        '[A-Z0-9]+') AS words
    FROM cleaned
), coded AS (
    SELECT row_no, place, basis
    FROM (SELECT *, unnest(words) AS code, generate_subscripts(words, 1) AS word_no FROM searched)
    JOIN codes USING (layout, code)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY word_no, basis DESC) = 1
), tokens AS (
    SELECT * EXCLUDE (t), ${text_standard_tokens} AS words
    FROM (
        SELECT *, translate(CASE layout
            WHEN 'fielded' THEN concat_ws(' ', address, street)
            WHEN 'citystate' THEN street_address
            ELSE pick_up_address END, '.,', '') AS t
        FROM cleaned)
), by_words AS (SELECT *, ${words_with_street_ordinals} AS whole FROM tokens),
one_line AS (SELECT row_no, whole AS t FROM by_words WHERE layout = 'freetext'),
located AS MATERIALIZED (
    SELECT row_no, found_street AS street_address, found_city AS city, found_state AS state
    FROM (${one_line_parts})
    UNION ALL SELECT
        row_no, whole,
        CASE WHEN state = 'M' THEN 'MANHATTAN' WHEN pu_from LIKE 'WE%RK' THEN 'NEW YORK CITY'
            ELSE pu_from END,
        if(state = 'M', 'NY', state)
    FROM by_words WHERE layout = 'fielded'
    UNION ALL SELECT
        row_no, whole, regexp_replace(locality, ' [^ ]*$', ''),
        CASE WHEN locality NOT LIKE '% %' THEN '' WHEN right(locality, 2) IN ('LI', 'WE') THEN 'NY'
            ELSE split_part(locality, ' ', -1) END
    FROM (
        SELECT *, ${text_with_borough} AS locality
        FROM (SELECT row_no, whole, city_state AS t FROM by_words WHERE layout = 'citystate'))
), rewritten AS (
    -- The trace of the rules is written for the streets of pickups_citystate.
    WITH settings AS (SELECT 1 AS most_passes), pickups_citystate AS (FROM located)
    SELECT street_text, arg_max(t, steps) AS street FROM (${rewrite_trace}) GROUP BY ALL
)
SELECT
    datetime,
    if(basis IS NULL, trim(rewritten.street, ' '), place[1]) AS street_address,
    if(basis IS NULL, trim(located.city, ' '), place[2]) AS city,
    if(basis IS NULL, trim(located.state, ' '), place[3]) AS state,
    source, coalesce(basis, 'text') AS basis
FROM cleaned JOIN located USING (row_no) LEFT JOIN coded USING (row_no)
LEFT JOIN rewritten ON street_text = trim(located.street_address, ' ')
