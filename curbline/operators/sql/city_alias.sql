SELECT pu_from, if(t LIKE 'WE%RK', 'NEW YORK CITY', t) AS city
FROM (SELECT pu_from, upper(trim(pu_from, ' ')) AS t FROM pickups_fielded)
