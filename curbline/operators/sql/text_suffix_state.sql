-- Expression: the state that the last three characters of t stand for.
if((${text_suffix_city}) IS NOT NULL AND t NOT LIKE '%ONC', 'NY', trim(right(t, 3), ' '))
