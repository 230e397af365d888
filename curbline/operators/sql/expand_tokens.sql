SELECT street, ${text_with_tokens_expanded} AS rewritten FROM (${clean_streets})
