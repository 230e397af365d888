SELECT pick_up_address, city_state, CASE
    WHEN regexp_matches(city_state, '(QU|ENS|BX|ONX|ONC|BK|NYC|YORK)$|KLYN')
    THEN 'NEW YORK CITY, NY'
    ELSE city_state END AS folded
FROM (${split_street_locality})
