SELECT pick_up_address, coalesce(left(t, ${text_street_end}), t) AS street_text
FROM (${strip_punctuation}) AS stripped(pick_up_address, t)
