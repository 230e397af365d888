WITH versions AS (
    SELECT built_in.street_address AS t, cleaned, string_split(cleaned, ' ') AS proposed
    FROM (${feed_records}) AS built_in
    JOIN (SELECT DISTINCT * FROM (${whole_word_street_cleanup})) AS whole_word
        ON whole_word.street_address = raw.street_address
    WHERE raw.layout = 'citystate' AND NOT regexp_full_match(
        upper(coalesce(raw.city_state, '')), ' *(LAG|JFK|NWK|BDL|WEA|TTB|MCA|NBG) *')
)
SELECT
    array_to_string(
        [w FOR w, i IN words IF w NOT IN proposed AND i = list_position(words, w)], ' ') AS lost,
    array_to_string(
        [w FOR w, i IN proposed IF w NOT IN words AND i = list_position(proposed, w)], ' ')
        AS gained,
    count(*) AS row_count,
    min(t) AS example
FROM (SELECT *, ${text_tokens} AS words FROM versions WHERE t <> cleaned)
GROUP BY 1, 2
