SELECT pick_up_address, city FROM (${parse_address})
