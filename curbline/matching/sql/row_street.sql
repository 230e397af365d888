-- Expression: street_address without a leading house number.
regexp_extract(street_address, '(?s)^(?:[-0-9]+ )?(.*)', 1)
