-- Expression: t with an ordinal suffix on its n-th all-digit token.
[
    array_to_string(
        list_transform(string_split(t, ' '), lambda w, i: if(i = place, ${token_as_ordinal}, w)),
            ' ')
    FOR place IN [[k FOR token, k IN string_split(t, ' ') IF regexp_full_match(token, '[0-9]+')][n]]
][1]
