SELECT pick_up_address, regexp_replace(t, '[[:punct:]]', '', 'g') AS rewritten
FROM (${clean_one_line_addresses})
