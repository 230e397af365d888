SELECT pick_up_address, ${text_from_house_number} AS street_address
FROM (${cut_at_street_marker}) AS cut(pick_up_address, t)
