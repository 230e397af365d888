SELECT
    source, city, state, count(*) AS pickups,
    count(DISTINCT nullif(street_address, '')) AS streets,
    count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY source) AS total FROM (${standardize_all_feeds}))
ANTI JOIN street_segments USING (city, state)
GROUP BY ALL
