-- Expression: the tokens of t from the first all-digit one onward, or all of them.
array_to_string((${text_tokens})[
    coalesce(list_position([regexp_full_match(w, '[0-9]+') FOR w IN ${text_tokens}], true), 1):
], ' ')
