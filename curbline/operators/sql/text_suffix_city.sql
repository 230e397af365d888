-- Expression: the city that the last three characters of t stand for.
CASE
    WHEN right(t, 3) IN ('NYC', 'ORK') THEN 'NEW YORK CITY'
    WHEN right(t, 3) IN (' BX', 'ONX', 'ONC') THEN 'BRONX'
    WHEN right(t, 3) IN (' BK', 'LYN') THEN 'BROOKLYN'
    WHEN right(t, 3) IN (' QU', 'ENS') THEN 'QUEENS'
    WHEN right(t, 3) IN (' SI', 'AND') THEN 'STATEN ISLAND'
    WHEN right(t, 3) = 'NY.' THEN 'YONKERS' END
