-- Expression: the locality t with a borough code spelled out.
CASE
    WHEN t LIKE '%NEW YORK%' THEN 'NEW YORK CITY NY'
    WHEN t LIKE '%QU' THEN 'QUEENS NY'
    WHEN t LIKE '%BX' THEN 'BRONX NY'
    WHEN t LIKE '%M' THEN 'MANHATTAN NY'
    WHEN t LIKE '%BK' THEN 'BROOKLYN NY'
    WHEN t LIKE '%SI' THEN 'STATEN ISLAND NY'
    ELSE t END
