SELECT chip, x, y, count(DISTINCT k.wafer_nr) AS wafers,
    count(DISTINCT k.wafer_nr) FILTER (abs(c) > 2) AS bad_wafers, bad_wafers / wafers AS bad_share
FROM centered WHERE k.wafer_nr IS NOT NULL
GROUP BY chip, x, y HAVING bad_wafers >= 3 AND bad_share >= 0.5
