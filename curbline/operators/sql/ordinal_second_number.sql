SELECT pick_up_address, ${text_with_ordinal} AS rewritten
FROM (SELECT *, 2 AS n FROM (${clean_one_line_addresses}))
