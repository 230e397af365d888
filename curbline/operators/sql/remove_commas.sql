SELECT street, translate(t, ',', '') AS rewritten FROM (${clean_streets})
