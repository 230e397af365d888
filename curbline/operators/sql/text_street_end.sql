-- Expression: the characters of t through its strongest street marker; null without one.
[strpos(t, m) + length(m) - 1 FOR m IN [
    'TH ', 'ST', ' ST ', ' RD ', 'MILE', 'LN ', 'CIR ', ' PARK ', ' HILL', ' SQ ', 'SQ,', ' CT ',
    ' OVERLOOK ', ' MALL, ', ' MALL ', ' OVAL ', ' PLZ ', ' PLAZA ', ' PL ', ' PLACE ', ' TER ',
    ' CRES ', ' PKWY ', ' LN ', 'CONCOURSE ', ' WLK ', ' APTS ', ' HWY ', ' DR ', ' BLVD ',
    ' EXPY ', 'EXPRESSWAY ', 'AVE ', ' AVE D ', ' LP ', ' LOOP ', 'WAY'
] IF contains(t, m)][-1]
