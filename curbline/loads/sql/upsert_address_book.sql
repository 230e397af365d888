SELECT
    street_address, city, state, count(*) AS pickups,
    min(datetime) AS first_seen, max(datetime) AS last_seen,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS outcome
FROM (
    SELECT *, false AS is_new FROM pickup_archive
    UNION ALL SELECT *, true FROM (${standardize_all_feeds}))
WHERE street_address <> ''
GROUP BY ALL
