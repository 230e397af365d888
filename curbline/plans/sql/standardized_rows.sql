-- Each row of raw_rows as the struct raw, with its five standard columns, untrimmed.
WITH cleaned AS (
    SELECT
        raw_rows AS raw, layout, ${row_pickup_time} AS datetime,
        upper(trim(COLUMNS('^(state|pu_from|.*address|street|city_state)$'), ' '))
    FROM raw_rows
),
fielded_coded AS (
    SELECT * REPLACE (street AS t), 1 AS n, ${text_prefix_airport} AS airport
    FROM (SELECT *, state AS t FROM cleaned WHERE layout = 'fielded')
),
fielded_ordinal AS (SELECT * REPLACE (replace(${text_with_ordinal}, ',', '') AS t)
FROM fielded_coded),
fielded_digits AS (SELECT * REPLACE (${text_with_digits} AS t) FROM fielded_ordinal),
fielded AS (
    SELECT
        raw, datetime,
        coalesce(airport[1], concat_ws(' ', address, ${text_with_tokens_expanded})),
        coalesce(airport[2], CASE
            WHEN state = 'M' THEN 'MANHATTAN'
            WHEN pu_from LIKE 'WE%RK' THEN 'NEW YORK CITY'
            ELSE pu_from END),
        coalesce(airport[3], if(state = 'M', 'NY', state))
    FROM fielded_digits
),
freetext_coded AS (
    SELECT raw, datetime, ${text_with_keyword_airport} AS t, 2 AS n
    FROM (SELECT *, pick_up_address AS t FROM cleaned WHERE layout = 'freetext')
),
freetext_short AS (SELECT * REPLACE (${text_abbreviated} AS t) FROM freetext_coded),
one_line AS (SELECT * REPLACE (${text_with_ordinal} AS t) FROM freetext_short),
freetext AS (SELECT raw, datetime, found_street, found_city, found_state FROM (${one_line_parts})),
citystate_coded AS (
    SELECT
        raw, datetime, coalesce(${text_code_street}, street_address) AS street,
        ${text_with_code_localities} AS t
    FROM (SELECT *, city_state AS t FROM cleaned WHERE layout = 'citystate')
),
citystate_located AS (
    SELECT raw, datetime, ${text_with_borough} AS locality, street AS t FROM citystate_coded
),
citystate_ordinal AS (SELECT * REPLACE (${text_with_ordinal_words} AS t) FROM citystate_located),
citystate AS (
    SELECT raw, datetime, ${text_with_suffixes_expanded}, regexp_replace(locality, ' [^ ]*$', ''),
        CASE
        WHEN locality NOT LIKE '% %' THEN ' '
        WHEN right(locality, 2) IN ('LI', 'WE') THEN 'NY'
        ELSE split_part(locality, ' ', -1) END
    FROM citystate_ordinal
)
SELECT *, split_part(raw.file_name, '_', 1) AS source
FROM (FROM fielded UNION ALL FROM freetext UNION ALL FROM citystate)
    AS records(raw, datetime, street_address, city, state)
