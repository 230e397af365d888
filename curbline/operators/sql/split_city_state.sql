SELECT
    city_state,
    regexp_replace(t, ' [^ ]*$', '') AS city,
    if(t NOT LIKE '% %', ' ', split_part(t, ' ', -1)) AS state
FROM (${clean_localities})
