SELECT upper(trim(COLUMNS(* EXCLUDE (file_name, received_at)), ' ')) FROM pickups_fielded
