WITH RECURSIVE streets AS (
    SELECT city, ${row_street} AS street, count(*) AS pickups
    FROM pickup_archive
    WHERE city <> '' AND street <> ''
    GROUP BY ALL
), relatives AS MATERIALIZED (
    SELECT city, x.street AS a, y.street AS b
    FROM streets AS x JOIN streets AS y USING (city)
    WHERE x.street[1] = y.street[1]
        AND regexp_replace(x.street, '\D', '', 'g') = regexp_replace(y.street, '\D', '', 'g')
        AND abs(length(x.street) - length(y.street)) <= 1
        AND x.street <> y.street
), links AS MATERIALIZED (SELECT * FROM relatives WHERE ${edits_between} = 1),
reach(city, street, other) AS (
    SELECT city, street, street FROM streets
    UNION
    SELECT reach.city, street, b FROM reach JOIN links ON links.city = reach.city AND a = other
)
SELECT own.*, first(other ORDER BY linked.pickups DESC, other) AS main_street, count(*) AS spellings
FROM streets AS own
JOIN reach USING (city, street)
JOIN streets AS linked ON linked.city = own.city AND linked.street = other
GROUP BY ALL
