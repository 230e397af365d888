-- The month's streets stand in for the feed that the rewrite rules otherwise run on.
WITH pickups_citystate AS (
    SELECT DISTINCT street_address FROM pickup_archive WHERE strftime(datetime, '%Y-%m') = '2024-01'
), recleaned AS (
    SELECT *, if(strftime(datetime, '%Y-%m') = '2024-01', rewritten, street_address) AS street
    FROM pickup_archive LEFT JOIN (${apply_rewrite_rules}) USING (street_address)
)
SELECT
    datetime, street AS street_address, city, state, source,
    street IS DISTINCT FROM recleaned.street_address AS changed
FROM recleaned
