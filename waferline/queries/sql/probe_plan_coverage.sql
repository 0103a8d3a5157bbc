WITH lines AS (
    SELECT *, unnest(range(ymin, ymax + 1))::INT AS y FROM chip_limits SEMI JOIN dies USING (chip)
),
cells AS (SELECT chip, unnest(range(xmin, xmax + 1))::INT AS x, y FROM lines)
SELECT chip, x, y, count(v) AS maps, count(DISTINCT k.wafer_nr) AS wafers
FROM cells LEFT JOIN dies USING (chip, x, y) GROUP BY ALL
