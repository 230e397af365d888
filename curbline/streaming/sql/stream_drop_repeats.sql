SELECT DISTINCT source, datetime, upper(trim(pick_up_address, ' ')) AS address_text
FROM (${dated_feed_rows})
WHERE layout = 'freetext' AND datetime IS NOT NULL
