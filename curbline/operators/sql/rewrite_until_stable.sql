WITH settings AS (SELECT 8 AS most_passes),
after_pass AS (
    SELECT street_text, pass, arg_max(t, steps) AS result FROM (${rewrite_trace}) GROUP BY ALL
), results AS (
    SELECT street_text, arg_max(result, pass) AS final_text, count(*) FILTER (changed) AS passes
    FROM (
        SELECT *, result <> lag(result) OVER (PARTITION BY street_text ORDER BY pass) AS changed
        FROM after_pass)
    GROUP BY ALL
)
SELECT street_text, count(*) AS row_count, final_text, passes::INT AS passes, passes < 8 AS settled
FROM (${clean_street_addresses}) JOIN results ON t = street_text
GROUP BY ALL
