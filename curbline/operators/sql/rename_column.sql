SELECT * RENAME (pu_from AS city) FROM pickups_fielded
