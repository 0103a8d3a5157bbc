WITH filled AS (
    SELECT k, 8 * (8 * (y - ymin) // (ymax - ymin + 1)) + 8 * (x - xmin) // (xmax - xmin + 1) AS z,
        count(*) AS n, avg(least(greatest(c, -10), 10)) AS mean
    FROM centered JOIN chip_limits USING (chip)
    WHERE x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax GROUP BY ALL
),
zones AS (SELECT k, unnest(range(64))::INT AS z FROM (SELECT DISTINCT k FROM filled))
SELECT unnest(k), z // 8 AS zone_row, z % 8 AS zone_col, coalesce(n, 0) AS dies,
    coalesce(mean, 0) AS zone_value
FROM zones LEFT JOIN filled USING (k, z)
