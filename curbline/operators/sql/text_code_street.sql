-- Expression: the street of the airport whose code is t.
CASE t
    WHEN 'LAG' THEN '102-05 DITMARS BLVD'
    WHEN 'JFK' THEN '148-18 134TH ST'
    WHEN 'NWK' THEN '3 BREWSTER RD'
    WHEN 'BDL' THEN 'SCHOEPHOESTER RD'
    WHEN 'WEA' THEN '240 AIRPORT RD'
    WHEN 'TTB' THEN '111 INDUSTRIAL AVE'
    WHEN 'MCA' THEN '100 ARRIVAL AVE'
    WHEN 'NBG' THEN '4000 HADLEY ROAD MC 429' END
