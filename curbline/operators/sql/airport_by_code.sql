SELECT
    coalesce(${text_code_street}, upper(trim(street_address, ' '))) AS street_address,
    ${text_with_code_localities} AS city_state
FROM (${clean_localities})
