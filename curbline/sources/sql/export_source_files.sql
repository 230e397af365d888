SELECT strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime, trim(COLUMNS(* EXCLUDE (datetime)), ' ')
FROM pickup_archive
