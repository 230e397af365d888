SELECT *, false AS inserted FROM pickup_archive
UNION ALL
SELECT *, true
FROM (SELECT * FROM (${standardize_all_feeds}) WHERE datetime IS NOT NULL EXCEPT
FROM pickup_archive)
