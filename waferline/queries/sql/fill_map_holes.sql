-- Every cell with a value offers it to the nine cells of its block, of which it is number 4.
WITH RECURSIVE known (step, map_id, chip, x, y, fill_round, v) AS (
    SELECT 0, map_id, chip, x, y, 0, v FROM stored_dies
    UNION ALL
    SELECT step + 1, map_id, chip, to_x, to_y,
        coalesce(min(fill_round) FILTER (place = 4), step + 1),
        coalesce(min(v) FILTER (place = 4), avg(v))
    FROM (
        SELECT *, x + place // 3 - 1 AS to_x, y + place % 3 - 1 AS to_y
        FROM (SELECT *, unnest(range(9))::INT AS place FROM known WHERE step < 10)
    ) JOIN chip_limits USING (chip)
    WHERE place = 4 OR (to_x BETWEEN xmin AND xmax AND to_y BETWEEN ymin AND ymax)
    GROUP BY step, map_id, chip, to_x, to_y HAVING bool_or(place = 4) OR count(*) >= 4
)
SELECT map_id, x, y, fill_round, v AS cell_value FROM known WHERE step = 10 AND fill_round > 0
