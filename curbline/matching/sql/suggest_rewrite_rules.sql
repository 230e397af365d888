WITH uses AS (
    SELECT DISTINCT
        city,
        regexp_replace(street_address, ' [^ ]+$', '') AS stem,
        split_part(street_address, ' ', -1) AS ending
    FROM pickup_archive
    WHERE city <> '' AND regexp_full_match(street_address, '(?s).+ [^ ]+')
), weighed AS (
    SELECT * FROM uses
    JOIN (SELECT ending, count(*) AS frequency FROM uses GROUP BY ALL) USING (ending)
)
SELECT
    rare.ending AS find_text, common.ending AS new_text, count(*) AS shared_contexts,
    count(*) / any_value(rare.frequency) AS confidence
FROM weighed AS rare JOIN weighed AS common USING (city, stem)
WHERE (-common.frequency, common.ending) < (-rare.frequency, rare.ending)
GROUP BY ALL
HAVING count(*) >= 3
