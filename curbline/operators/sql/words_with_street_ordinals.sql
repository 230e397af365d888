-- Expression: the list of words as a text, with ordinals ahead of ST and AVE.
array_to_string(list_transform(words, lambda w, i: CASE
    WHEN i > 1 AND words[i + 1] IN ('ST', 'AVE') AND regexp_full_match(w, '[0-9]+')
    THEN ${token_as_ordinal} ELSE w END), ' ')
