SELECT street_address, ${text_with_suffixes_expanded} AS rewritten FROM (${clean_street_addresses})
