SELECT t AS state_text, if(t = 'M', 'MANHATTAN', city) AS city, if(t = 'M', 'NY', t) AS state
FROM (${clean_fielded_addresses})
