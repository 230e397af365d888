WITH served AS (
    SELECT DISTINCT source, street_address, city
    FROM (${archive_by_register_city})
    WHERE street_address <> '' AND city <> ''
), sizes AS (SELECT source, count(*) AS addresses FROM served GROUP BY ALL),
pairs AS (
    SELECT
        a.source AS source_a, b.source AS source_b,
        a.addresses AS addresses_a, b.addresses AS addresses_b,
        (SELECT count(*) FROM served AS x JOIN served AS y USING (street_address, city)
            WHERE x.source = a.source AND y.source = b.source) AS addresses_both
    FROM sizes AS a JOIN sizes AS b ON a.source < b.source
)
SELECT *, addresses_both / (addresses_a + addresses_b - addresses_both) AS jaccard FROM pairs
