WITH tokens AS (
    SELECT ${text_tokens} AS words FROM (${strip_punctuation}) AS stripped(pick_up_address, t)
), visits AS (
    SELECT
        array_to_string(words[:house - 1], ' ') AS venue,
        array_to_string(words[house:], ' ') AS address,
        count(*) AS uses
    FROM (
        SELECT *, list_position([regexp_full_match(w, '[0-9]+') FOR w IN words], true) AS house
        FROM tokens)
    WHERE house > 1
    GROUP BY ALL
)
SELECT
    venue, sum(uses)::BIGINT AS pickups, count(*) AS addresses,
    first(address ORDER BY uses DESC, address) AS usual_address, max(uses) AS usual_pickups
FROM visits
GROUP BY venue
