WITH outside AS (
    SELECT map_id, count(*) AS n FROM stored_entries JOIN chip_limits USING (chip)
    WHERE x IS NOT NULL AND y IS NOT NULL AND (x < xmin OR x > xmax OR y < ymin OR y > ymax)
    GROUP BY map_id
)
SELECT map_id, chip, xmin, xmax, ymin, ymax,
    (xmax - xmin + 1)::BIGINT * (ymax - ymin + 1) AS grid_cells,
    if(xmin IS NULL, NULL, coalesce(n, 0)) AS entries_outside
FROM stored_maps LEFT JOIN chip_limits USING (chip) LEFT JOIN outside USING (map_id)
