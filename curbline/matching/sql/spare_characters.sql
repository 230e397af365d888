-- Expression: one-byte characters that addresses do not hold.
array_to_string([chr(c::INT) FOR c IN range(1, 32) IF c NOT BETWEEN 9 AND 13], '')
