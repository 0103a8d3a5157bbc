-- A die is a corner of one side of the hull if every chord arriving at it is steeper than every
-- chord leaving it. The left side is mirrored, so that both are handled as right sides.
WITH outermost AS (
    SELECT k, side, y::BIGINT AS y, max(side * x::BIGINT) AS x
    FROM (SELECT *, unnest([-1, 1]) AS side FROM dies) GROUP BY ALL
),
corners AS (
    SELECT k, side, a.x, a.y FROM outermost a JOIN outermost b USING (k, side)
    GROUP BY k, side, a.x, a.y
    HAVING coalesce(
        min((a.x - b.x) / (a.y - b.y)) FILTER (b.y < a.y)
            > max((a.x - b.x) / (a.y - b.y)) FILTER (b.y > a.y),
        true
    )
),
edges AS (
    SELECT *, lead(x) OVER s AS next_x, lead(y) OVER s AS next_y
    FROM corners WINDOW s AS (PARTITION BY k, side ORDER BY y)
),
areas AS (
    SELECT k, coalesce(sum((x + next_x) * (next_y - y)) / 2, 0) AS area FROM edges GROUP BY k
),
reach AS (
    SELECT k, side, line,
        side * floor(x + coalesce((next_x - x) * (line - y) / (next_y - y), 0)) AS x
    FROM (SELECT *, unnest(range(y, coalesce(next_y, y + 1))) AS line FROM edges)
),
lines AS (
    SELECT k, line, min(x) FILTER (side = -1) AS x_from, min(x) FILTER (side = 1) AS x_to
    FROM reach GROUP BY ALL
),
covered AS (
    SELECT k, sum(greatest(least(x_to, xmax) - greatest(x_from, xmin) + 1, 0)) AS cells
    FROM lines JOIN chip_limits ON chip = k.chip WHERE line BETWEEN ymin AND ymax GROUP BY k
),
measured AS (
    SELECT k, (xmax - xmin + 1) * (ymax - ymin + 1) AS grid_cells,
        count(*) FILTER (x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax) AS measured_cells
    FROM dies JOIN chip_limits USING (chip) GROUP BY ALL
)
SELECT unnest(k), measured_cells, between_dies AS interpolated_cells,
    grid_cells - measured_cells - between_dies AS fill_cells, area AS hull_area
FROM (
    SELECT *, if(area = 0, 0, coalesce(cells, 0) - measured_cells)::BIGINT AS between_dies
    FROM measured JOIN areas USING (k) LEFT JOIN covered USING (k)
)
