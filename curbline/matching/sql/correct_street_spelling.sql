WITH streets AS (
    SELECT city, ${row_street} AS a, count(*) AS pickups
    FROM (${archive_by_register_city})
    WHERE city <> '' AND a <> ''
    GROUP BY ALL
), registered AS (SELECT DISTINCT city, street_name AS b FROM street_segments),
candidates AS (
    SELECT city, a, b, (${edits_between})::INT AS edits
    FROM streets JOIN registered USING (city)
    WHERE regexp_replace(a, '\D', '', 'g') = regexp_replace(b, '\D', '', 'g')
        AND abs(length(a) - length(b)) <= 2
)
SELECT city, a AS street, pickups, b AS suggestion, edits
FROM streets LEFT JOIN (FROM candidates WHERE edits <= 2) USING (city, a)
QUALIFY row_number() OVER (PARTITION BY city, a ORDER BY edits, b) = 1 AND edits IS DISTINCT FROM 0
