SELECT pick_up_address, ${text_with_ordinal} AS rewritten
FROM (SELECT pick_up_address, ${text_abbreviated} AS t, 2 AS n FROM (${clean_one_line_addresses}))
