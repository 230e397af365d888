WITH numbered AS MATERIALIZED (
    SELECT 'citystate' AS layout, row_number() OVER () AS row_no, * FROM pickups_changing
    UNION ALL BY NAME (FROM (${raw_feed_rows}) LIMIT 0)
), raw_rows AS (
    SELECT *, false AS amended FROM numbered
    UNION ALL
    SELECT * REPLACE (
        regexp_replace(pickup_date, '^ *(\d{4})-(\d\d?)-(\d\d?) *$', '\2/\3/\1') AS pickup_date,
        if(regexp_full_match(pickup_time, ' *(0?[1-9]|1[0-2]):\d\d [AaPp][Mm] *'),
            strftime(try_strptime(upper(trim(pickup_time)), '%I:%M %p'), '%H:%M'),
            pickup_time) AS pickup_time,
        regexp_replace(trim(city_state, ' '), ' +\d{5}$', '') AS city_state), true
    FROM numbered
), checked AS (
    SELECT *, concat_ws(',',
        if(datetime IS NULL, 'bad_datetime', NULL),
        if(street_address <> '', NULL, 'no_street'),
        if(city <> '', NULL, 'no_city'),
        if(regexp_full_match(state, '[A-Z][A-Z]'), NULL, 'bad_state')) AS failed
    FROM (
        SELECT raw, datetime, trim(COLUMNS('street_address|city|state'), ' '), source
        FROM (${standardized_rows}))
)
SELECT
    raw.file_name, * EXCLUDE (raw, failed),
    CASE WHEN NOT raw.amended THEN 'accepted' WHEN failed = '' THEN 'released' ELSE 'held' END
        AS outcome,
    nullif(failed, '') AS reasons
FROM checked
WHERE raw.amended OR failed = ''
QUALIFY row_number() OVER (PARTITION BY raw.row_no ORDER BY raw.amended) = 1
