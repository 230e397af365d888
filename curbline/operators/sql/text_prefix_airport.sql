-- Expression: street, city and state of the airport whose code t starts with.
CASE
    WHEN t LIKE 'ISP%' THEN ['100 ARRIVAL AVE', 'RONKONKOMA', 'NY']
    WHEN t LIKE 'TEB%' THEN ['111 INDUSTRIAL AVE', 'TETERBORO', 'NJ']
    WHEN t LIKE 'HPN%' THEN ['240 AIRPORT RD', 'WHITE PLAINS', 'NY']
    WHEN t LIKE 'NWK%' OR t LIKE 'EWR%' THEN ['3 BREWSTER RD', 'NEWARK', 'NJ']
    WHEN t LIKE 'JFK%' THEN ['148-18 134TH ST', 'JAMAICA', 'NY']
    WHEN t LIKE 'LGA%' OR t LIKE 'LAG%' THEN ['102-05 DITMARS BLVD', 'EAST ELMHURST', 'NY'] END
