SELECT pick_up_address, right(t, 3) AS suffix FROM (${clean_one_line_addresses})
