-- Every pair of a text and a partner that qualifies; the query may report any one per text.
WITH texts AS (
    SELECT trim(regexp_replace(upper(pick_up_address), '[^A-Z0-9]+', ' ', 'g')) AS t,
        count(*) AS pickups
    FROM pickups_freetext
    WHERE length(t) >= 3
    GROUP BY ALL
), sets AS (
    SELECT *,
        regexp_replace(t, '\D', '', 'g') AS digits,
        list_distinct([t[k:k + 2] FOR k IN range(1, length(t) - 1)]) AS trigrams
    FROM texts
), pairs AS (
    SELECT own.t, other.t AS similar_text,
        len(list_intersect(own.trigrams, other.trigrams))
            / list_unique(own.trigrams || other.trigrams) AS similarity
    FROM sets AS own JOIN sets AS other USING (digits)
    WHERE (-other.pickups, other.t) < (-own.pickups, own.t)
)
SELECT t AS address_text, pickups, similar_text, similarity
FROM texts LEFT JOIN (FROM pairs WHERE similarity >= 0.8) USING (t)
