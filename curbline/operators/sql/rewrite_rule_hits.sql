WITH settings AS (SELECT 1 AS most_passes),
met_by_rows AS (
    SELECT trace.*
    FROM (${rewrite_trace}) AS trace
    JOIN (${clean_street_addresses}) AS feed ON feed.t = street_text
)
SELECT
    rule_id,
    step_no,
    count(*) FILTER (guarded) AS rows_guarded,
    count(*) FILTER (t <> met) AS rows_changed,
    count(DISTINCT met) FILTER (t <> met) AS texts_changed
FROM rewrite_rules LEFT JOIN met_by_rows USING (rule_id)
GROUP BY ALL
