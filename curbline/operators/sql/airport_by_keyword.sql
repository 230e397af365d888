SELECT pick_up_address, ${text_with_keyword_airport} AS rewritten FROM (${clean_one_line_addresses})
