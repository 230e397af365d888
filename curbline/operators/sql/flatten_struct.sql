SELECT
    * EXCLUDE (city_state, t),
    regexp_replace(t, ' [^ ]*$', '') AS city,
    if(t NOT LIKE '% %', ' ', split_part(t, ' ', -1)) AS state
FROM (SELECT *, upper(trim(city_state, ' ')) AS t FROM pickups_citystate)
