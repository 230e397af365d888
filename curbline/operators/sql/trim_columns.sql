SELECT
    trim(file_name, ' ') AS file_name,
    received_at,
    trim(COLUMNS(* EXCLUDE (file_name, received_at)), ' ')
FROM pickups_citystate
