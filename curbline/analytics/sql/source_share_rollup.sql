WITH levels AS (
    SELECT
        area_level, date_trunc('month', datetime)::DATE AS pickup_month,
        if(area_level = 'all', NULL, state) AS state, if(area_level = 'city', city, NULL) AS city,
        source, count(*) AS pickups
    FROM (SELECT *, unnest(['city', 'state', 'all']) AS area_level FROM pickup_archive)
    WHERE datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *, pickups / sum(pickups) OVER (PARTITION BY area_level, pickup_month, state, city) AS share
FROM levels
