-- Expression: t, or the one-line address of the airport that it mentions.
CASE
    WHEN t LIKE '%JFK%' THEN '148-18 134TH ST JAMAICA, NY'
    WHEN t LIKE '%LGA %' OR t LIKE '%LA GUA%' THEN '102-05 DITMARS BLVD EAST ELMHURST, NY'
    WHEN t LIKE '%NWK%' OR t LIKE '%EWR%' THEN '3 BREWSTER RD NEWARK, NJ'
    WHEN t LIKE '%HPN%' THEN '240 AIRPORT RD WHITE PLAINS, NY'
    ELSE t END
