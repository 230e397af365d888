-- The fielded feed's cleaned address parts, with the state as t.
SELECT
    upper(trim(state, ' ')) AS t,
    upper(trim(pu_from, ' ')) AS city,
    upper(concat_ws(' ', trim(address, ' '), trim(street, ' '))) AS street_address
FROM pickups_fielded
