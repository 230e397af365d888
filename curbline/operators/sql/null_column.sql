SELECT *, NULL::VARCHAR AS city FROM pickups_freetext
