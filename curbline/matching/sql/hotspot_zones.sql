WITH RECURSIVE busy AS (
    SELECT floor(x_from / 250)::INT AS cell_x, floor(y_from / 250)::INT AS cell_y,
        count(*) AS pickups
    FROM (${geocode_pickups}) JOIN street_segments USING (segment_id)
    WHERE x_from IS NOT NULL AND y_from IS NOT NULL
    GROUP BY 1, 2
    QUALIFY count(*) >= 2 * avg(count(*)) OVER ()
), reach(cell_x, cell_y, x, y) AS (
    SELECT cell_x, cell_y, cell_x, cell_y FROM busy
    UNION
    SELECT reach.cell_x, reach.cell_y, busy.cell_x, busy.cell_y
    FROM reach JOIN busy
        ON busy.cell_x BETWEEN x - 1 AND x + 1 AND busy.cell_y BETWEEN y - 1 AND y + 1
)
SELECT
    own.*, min([x, y])[1] AS zone_x, min([x, y])[2] AS zone_y,
    count(*) AS zone_cells, sum(other.pickups)::BIGINT AS zone_pickups
FROM busy AS own
JOIN reach USING (cell_x, cell_y)
JOIN busy AS other ON other.cell_x = x AND other.cell_y = y
GROUP BY ALL
