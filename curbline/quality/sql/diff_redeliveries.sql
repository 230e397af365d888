WITH pairs AS (
    SELECT delivery_id, file_name,
        lag(delivery_id) OVER (
            PARTITION BY file_name ORDER BY received_at, delivery_id) AS previous_id
    FROM landing_files
), lines AS (
    SELECT delivery_id AS id, line, row_number() OVER (PARTITION BY delivery_id, line) AS copy_no
    FROM (${delivered_lines})
), compared AS (
    SELECT *, (
        SELECT count(*) FROM lines AS newer JOIN lines AS older USING (line, copy_no)
        WHERE newer.id = delivery_id AND older.id = previous_id) AS lines_kept
    FROM pairs
    WHERE previous_id IS NOT NULL
)
SELECT *,
    (SELECT count(*) FROM lines WHERE id = delivery_id) - lines_kept AS lines_added,
    (SELECT count(*) FROM lines WHERE id = previous_id) - lines_kept AS lines_removed
FROM compared
