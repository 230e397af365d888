SELECT
    delivery_id, file_name, array_to_string(names, '|') AS header_names, layout, status,
    count(*) FILTER (line_no > 0) AS data_lines,
    count(*) FILTER (len(fields) <> len(names)) AS ragged_lines
FROM (${delivered_headers}) LEFT JOIN (${delivered_lines}) USING (delivery_id)
GROUP BY ALL
