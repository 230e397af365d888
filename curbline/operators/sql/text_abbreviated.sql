-- Expression: t with its street types shortened.
(t).replace(' ROAD ', ' RD ').replace('DRIVE', 'DR').replace('AVENUE', 'AVE')
    .replace('AV ', 'AVE ').replace('LANE', 'LN').replace('CIRCLE', 'CIR').replace('SQUARE', 'SQ')
    .replace('TERRACE', 'TER').replace('TER W', 'TER').replace('TER E', 'TER')
    .replace('CRESCENT', 'CRES').replace('PKY', 'PKWY').replace('PARKWAY', 'PKWY')
    .replace(' WALK ', ' WLK ').replace(' BL ', ' BLVD ').replace('BLVD,', 'BLVD')
    .replace('BOULEVARD', 'BLVD')
