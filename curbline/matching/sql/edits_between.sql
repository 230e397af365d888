-- Expression: the edit distance of the texts a and b. DuckDB counts bytes, so each non-ASCII
-- character of the two is first swapped for a control character of its own.
levenshtein(
    translate(a, regexp_replace(a || b, '[[:ascii:]]', '', 'g'), ${spare_characters}),
    translate(b, regexp_replace(a || b, '[[:ascii:]]', '', 'g'), ${spare_characters}))
