SELECT file_name, split_part(file_name, '_', 1) AS source FROM pickups_freetext
