SELECT right(t, 3) AS suffix, ${text_suffix_state} AS state FROM (${clean_one_line_addresses})
