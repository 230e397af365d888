SELECT street, ${text_with_ordinal} AS rewritten FROM (SELECT *, 1 AS n FROM (${clean_streets}))
