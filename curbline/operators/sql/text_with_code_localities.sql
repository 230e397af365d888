-- Expression: t with every airport code spelled out as a city and state.
(t).replace('LAG', 'EAST ELMHURST NY').replace('JFK', 'JAMAICA NY').replace('NWK', 'NEWARK NJ')
    .replace('BDL', 'WINDSOR LOCKS CT').replace('WEA', 'WHITE PLAINS NY')
    .replace('TTB', 'TETERBORO NJ').replace('MCA', 'RONKONKOMA NY')
    .replace('NBG', 'SOUTH PLAINFIELD NJ')
