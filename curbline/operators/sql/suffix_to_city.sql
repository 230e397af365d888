SELECT right(t, 3) AS suffix, ${text_suffix_city} AS city FROM (${clean_one_line_addresses})
