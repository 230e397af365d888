-- The second pass counts its candidates exactly, so the result can be stated exactly.
SELECT t AS address_text, count(*) AS pickups
FROM (${clean_one_line_addresses})
WHERE t <> ''
GROUP BY t
QUALIFY count(*) / sum(count(*)) OVER () >= 0.0005
