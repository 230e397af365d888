SELECT street, regexp_replace(t, '( P)Z', '\1LZ', 'g') AS expanded FROM (${clean_streets})
