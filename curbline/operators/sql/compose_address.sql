SELECT address, street, coalesce(address || ' ' || street, address, street, '') AS street_address
FROM (${normalize_values})
