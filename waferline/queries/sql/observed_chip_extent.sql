SELECT chip, min(x) AS seen_xmin, max(x) AS seen_xmax, min(y) AS seen_ymin, max(y) AS seen_ymax,
    count(DISTINCT (x, y)) AS positions,
    if(count(xmin) > 0, count(DISTINCT (x, y)) FILTER (NOT inside), NULL) AS positions_outside,
    if(count(xmin) > 0, count(*) FILTER (NOT inside), NULL) AS rows_outside
FROM (
    SELECT *, x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax AS inside
    FROM source LEFT JOIN chip_limits USING (chip)
    WHERE process = 'Prober' AND chip IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
)
GROUP BY chip
