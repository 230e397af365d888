-- Each distinct street after every step of up to most_passes passes through the rewrite rules.
WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (ORDER BY step_no, rule_id) - 1 AS place, count(*) OVER () AS total
    FROM rewrite_rules
), trace(street_text, steps, pass, rule_id, guarded, met, t) AS (
    SELECT DISTINCT t, 0::BIGINT, 0::BIGINT, NULL::BIGINT, false, t, t
    FROM (${clean_street_addresses})
    WHERE t IS NOT NULL
    UNION ALL
    SELECT
        street_text, steps + 1, steps // total + 1, rules.rule_id,
        coalesce(CASE guard_kind
            WHEN 'always' THEN true
            WHEN 'equals' THEN t = guard_text
            WHEN 'starts' THEN starts_with(t, guard_text)
            WHEN 'ends' THEN ends_with(t, guard_text)
            WHEN 'contains' THEN contains(t, guard_text) END, false) AS holds,
        t,
        if(holds AND find_text <> '', replace(t, find_text, coalesce(new_text, '')), t)
    FROM trace JOIN rules ON place = steps % (SELECT count(*) FROM rewrite_rules)
    WHERE steps < total * (SELECT most_passes FROM settings)
)
SELECT * FROM trace
