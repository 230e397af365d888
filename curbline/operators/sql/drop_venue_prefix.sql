SELECT pick_up_address, ${text_from_house_number} AS rewritten FROM (${clean_one_line_addresses})
