WITH delays AS (
    SELECT source, (received_at::DATE - datetime::DATE)::INT AS days_late
    FROM (${dated_feed_rows})
    WHERE datetime IS NOT NULL
)
SELECT source, days_late, count(*) AS pickups, any_value(share) AS complete_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY source ORDER BY days_late) AS share FROM delays)
GROUP BY ALL
