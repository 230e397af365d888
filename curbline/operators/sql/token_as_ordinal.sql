-- Expression: the all-digit token w with its English ordinal suffix.
w || CASE
    WHEN right('0' || w, 2) LIKE '1_' THEN 'TH'
    WHEN w LIKE '%1' THEN 'ST'
    WHEN w LIKE '%2' THEN 'ND'
    WHEN w LIKE '%3' THEN 'RD'
    ELSE 'TH' END
