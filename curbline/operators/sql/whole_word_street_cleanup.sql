WITH plain AS (
    SELECT street_address, translate(upper(street_address), '.,', '') AS t FROM pickups_citystate
)
SELECT street_address, ${words_with_street_ordinals} AS cleaned
FROM (SELECT street_address, ${text_standard_tokens} AS words FROM plain)
