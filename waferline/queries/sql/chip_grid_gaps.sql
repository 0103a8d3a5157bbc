WITH lines AS (
    SELECT map_id, xmin, xmax, unnest(range(ymin, ymax + 1))::INT AS y
    FROM stored_maps JOIN chip_limits USING (chip)
),
grid AS (SELECT map_id, y, unnest(range(xmin, xmax + 1))::INT AS x FROM lines),
unmeasured AS (
    SELECT *, x - row_number() OVER (PARTITION BY map_id, y ORDER BY x) AS run
    FROM grid ANTI JOIN stored_dies USING (map_id, x, y)
)
SELECT map_id, y, min(x) AS x_from, max(x) AS x_to, count(*)::INT AS cells
FROM unmeasured GROUP BY map_id, y, run
