-- Expression: the date of a raw row, by its layout.
CASE
    WHEN contains(pickup_date, '0000') THEN NULL
    WHEN layout = 'fielded' AND regexp_full_match(pickup_date, ' *\d{4}\.\d\d?\.\d\d? *')
    THEN try_strptime(trim(pickup_date), '%Y.%m.%d')::DATE
    WHEN layout <> 'fielded' AND regexp_full_match(pickup_date, ' *\d\d?/\d\d?/\d{4} *')
    THEN try_strptime(trim(pickup_date), '%m/%d/%Y')::DATE END
