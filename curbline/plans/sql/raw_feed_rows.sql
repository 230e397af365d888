-- The raw rows of all three feeds, with their layout.
SELECT 'fielded' AS layout, * FROM pickups_fielded
UNION ALL BY NAME SELECT 'freetext' AS layout, * FROM pickups_freetext
UNION ALL BY NAME SELECT 'citystate' AS layout, * FROM pickups_citystate
