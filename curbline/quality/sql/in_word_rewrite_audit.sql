WITH searches(column_name, texts) AS (VALUES
    ('street', 'FIRST SECOND THIRD FOUR FIFTH SIX SEVEN EIGHTH NINTH'),
    ('street_address', 'FIRST SECOND THIRD FOUR FIFTH SIX SEVEN EIGHTH NINTH'),
    ('city_state', 'LAG JFK NWK BDL WEA TTB MCA NBG'),
    ('pick_up_address',
        'JFK NWK EWR HPN DRIVE AVENUE LANE CIRCLE SQUARE TERRACE CRESCENT PKY PARKWAY BOULEVARD')
), words AS (
    SELECT column_name, unnest(list_distinct(regexp_extract_all(upper(raw), '[A-Z]+'))) AS word
    FROM (${raw_feed_rows})
    UNPIVOT (raw FOR column_name IN (street, street_address, city_state, pick_up_address))
)
SELECT column_name, search_text, word, count(*) AS row_count
FROM words
JOIN (SELECT column_name, unnest(string_split(texts, ' ')) AS search_text FROM searches)
    USING (column_name)
WHERE contains(word, search_text) AND word NOT IN (search_text, 'FOURTH', 'SIXTH', 'SEVENTH')
GROUP BY ALL
