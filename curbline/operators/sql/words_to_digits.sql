SELECT street, ${text_with_digits} AS rewritten FROM (${clean_streets})
