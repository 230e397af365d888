SELECT street_address, ${text_with_ordinal_words} AS rewritten FROM (${clean_street_addresses})
