SELECT map_id, unnest(range(xmin, xmax + 1))::INT AS x, y
FROM (
    SELECT map_id, xmin, xmax, unnest(range(ymin, ymax + 1))::INT AS y
    FROM stored_maps JOIN chip_limits USING (chip)
)
