WITH settings AS (SELECT 1 AS most_passes),
results AS (
    SELECT street_text, arg_max(t, steps) AS rewritten, count(*) FILTER (t <> met) AS fired
    FROM (${rewrite_trace})
    GROUP BY ALL
)
SELECT street_address, rewritten, coalesce(fired, 0)::INT AS rules_fired
FROM (${clean_street_addresses}) LEFT JOIN results ON t = street_text
