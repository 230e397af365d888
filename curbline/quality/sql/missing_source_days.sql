WITH days AS (${daily_source_counts})
SELECT
    later.source,
    earlier.pickup_day + 1 AS gap_start,
    later.pickup_day - 1 AS gap_end,
    (later.pickup_day - earlier.pickup_day - 1)::INT AS missing_days,
    earlier.pickups AS pickups_before,
    later.pickups AS pickups_after
FROM days AS later
ASOF JOIN days AS earlier ON later.source = earlier.source AND later.pickup_day > earlier.pickup_day
WHERE missing_days > 0
