WITH marked AS (
    SELECT *, datetime > lag(datetime) OVER in_order + INTERVAL 10 MINUTE AS opens_run
    FROM pickup_archive
    WHERE datetime IS NOT NULL AND street_address <> ''
    WINDOW in_order AS (PARTITION BY street_address, city ORDER BY datetime)
), numbered AS (
    SELECT *,
        count(*) FILTER (opens_run) OVER (
            PARTITION BY street_address, city ORDER BY datetime) AS run_no
    FROM marked
)
SELECT
    street_address, city, min(datetime) AS burst_start, max(datetime) AS burst_end,
    count(*) AS pickups, count(DISTINCT source) AS sources
FROM numbered
GROUP BY street_address, city, run_no
HAVING count(*) >= 3
