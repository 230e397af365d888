WITH one_line AS (${clean_one_line_addresses})
SELECT pick_up_address, found_street AS street_address, found_city AS city, found_state AS state
FROM (${one_line_parts})
