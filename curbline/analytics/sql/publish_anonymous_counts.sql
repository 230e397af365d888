WITH eligible AS (
    SELECT
        *, regexp_replace(street_address, '^[0-9-]+ ', '') AS street, datetime::DATE AS day,
        date_trunc('month', datetime)::DATE AS month
    FROM pickup_archive
    WHERE datetime IS NOT NULL AND street_address <> '' AND city <> ''
), by_day AS (
    SELECT *, count(DISTINCT street_address) OVER (PARTITION BY city, state, street, day) >= 5 AS safe
    FROM eligible
), by_month AS (
    SELECT * REPLACE (
        count(DISTINCT street_address) OVER (PARTITION BY city, state, street, month) >= 5 AS safe)
    FROM (FROM by_day WHERE NOT safe)
), by_city AS (
    SELECT * REPLACE (
        count(DISTINCT street_address) OVER (PARTITION BY city, state, month) >= 5 AS safe)
    FROM (FROM by_month WHERE NOT safe)
), released AS (
    SELECT 'street_day' AS detail, day AS period_start, state, city, street FROM by_day WHERE safe
    UNION ALL SELECT 'street_month', month, state, city, street FROM by_month WHERE safe
    UNION ALL SELECT 'city_month', month, state, city, NULL FROM by_city WHERE safe
)
SELECT *, count(*) AS pickups FROM released GROUP BY ALL
UNION ALL BY NAME
SELECT
    'withheld' AS detail,
    (SELECT count(*) FROM pickup_archive) - (SELECT count(*) FROM released) AS pickups
