-- Expression: the wall-clock time of a raw row, by its layout.
(${row_pickup_day}) + CASE
    WHEN layout = 'freetext' AND regexp_full_match(pickup_time, ' *\d\d?:\d\d:\d\d [AaPp][Mm] *')
    THEN try_strptime(upper(trim(pickup_time)), '%I:%M:%S %p')::TIME
    WHEN layout <> 'freetext' AND regexp_full_match(pickup_time, ' *\d\d?:\d\d *')
        AND trim(pickup_time) NOT LIKE '24%'
    THEN try_strptime(trim(pickup_time), '%H:%M')::TIME END
