SELECT pick_up_address, ${text_suffix_city} AS city, ${text_suffix_state} AS state
FROM (${clean_one_line_addresses})
