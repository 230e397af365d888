-- Every line of every delivery, the header being line 0, with its unquoted fields.
WITH files AS (
    SELECT delivery_id, [
        l FOR l IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r\n|\n|\r')
        IF trim(l, ' ') <> ''
    ] AS lines
    FROM landing_files
)
SELECT *, [
    if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
    FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM (SELECT delivery_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
FROM files)
