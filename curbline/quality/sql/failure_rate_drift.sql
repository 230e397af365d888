WITH days AS (
    SELECT
        source, raw.received_at::DATE AS arrival_day, count(*) AS records,
        count(*) - count(datetime) FILTER (
            street_address <> '' AND city <> '' AND regexp_full_match(state, '[A-Z]{2}')) AS failed
    FROM (${published_records})
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT (sum(failed) + 1) / (sum(records) + 2) FROM days AS earlier
        WHERE source = today.source AND today.arrival_day - arrival_day BETWEEN 1 AND 28
    ) AS usual_share
    FROM days AS today
)
SELECT *,
    (failed - records * usual_share) / sqrt(records * usual_share * (1 - usual_share))
        AS deviations,
    (deviations >= 5) IS TRUE AS alarm
FROM compared
