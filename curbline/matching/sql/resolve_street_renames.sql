WITH RECURSIVE streets AS (
    SELECT ${row_street} AS street, count(*) AS pickups
    FROM pickup_archive
    WHERE street <> ''
    GROUP BY ALL
), walk(street, pickups, reached, passed) AS (
    SELECT street, pickups, street, []::VARCHAR[] FROM streets
    UNION ALL
    SELECT street, pickups, new_name, list_append(passed, reached)
    FROM walk JOIN street_renames ON old_name = reached
    WHERE NOT list_contains(passed, reached)
)
SELECT
    street, pickups,
    if(list_contains(passed, reached), NULL, reached) AS current_name,
    if(list_contains(passed, reached), NULL, len(passed))::INT AS hops,
    list_contains(passed, reached) AS in_loop
FROM walk
QUALIFY row_number() OVER (PARTITION BY street ORDER BY len(passed) DESC) = 1
