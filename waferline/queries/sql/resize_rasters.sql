-- Weights are scaled by max(s, 1), which cancels out and leaves them exact binary fractions.
WITH sizes AS (SELECT DISTINCT unnest([xmax - xmin + 1, ymax - ymin + 1]) AS size FROM chip_limits),
weights AS (
    SELECT *, sum(w) OVER (PARTITION BY size, i) AS total
    FROM (
        SELECT *, greatest(size / 256, 1) - abs(j + 0.5 - (i + 0.5) * (size / 256)) AS w
        FROM (
            SELECT *, unnest(range(256)) AS i
            FROM (SELECT size, unnest(range(size)) AS j FROM sizes)
        )
    )
    WHERE w > 0
),
across AS (
    SELECT map_id, ymax - ymin + 1 AS height, y - ymin AS line, i::INT AS pixel_col,
        floor(sum(floor(255 * scaled) * w) / min(total) + 0.5) AS grey
    FROM stored_on_grid JOIN weights ON size = xmax - xmin + 1 AND j = x - xmin GROUP BY ALL
)
SELECT map_id, i::INT AS pixel_row, pixel_col,
    floor(sum(grey * w) / min(total) + 0.5)::INT AS grey_level
FROM across JOIN weights ON size = height AND j = line
GROUP BY map_id, i, pixel_col HAVING grey_level > 0
