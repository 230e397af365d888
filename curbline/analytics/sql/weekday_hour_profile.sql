WITH dated AS (
    SELECT source, isodow(datetime) AS weekday_no, hour(datetime) AS hour_no, datetime
    FROM pickup_archive
    WHERE datetime IS NOT NULL
), slots AS (
    SELECT source, (slot // 24 + 1)::INT AS weekday_no, (slot % 24)::INT AS hour_no
    FROM (SELECT source, unnest(range(168)) AS slot FROM (SELECT DISTINCT source FROM dated))
), counts AS (
    SELECT slots.*, count(datetime) AS pickups
    FROM slots LEFT JOIN dated USING (source, weekday_no, hour_no)
    GROUP BY ALL
)
SELECT *,
    pickups / sum(pickups) OVER (PARTITION BY source) AS share,
    row_number() OVER (
        PARTITION BY source ORDER BY pickups DESC, weekday_no, hour_no) = 1 AS is_peak
FROM counts
