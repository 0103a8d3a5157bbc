WITH RECURSIVE bad AS (
    SELECT *, row_number() OVER (ORDER BY k, y, x) AS die FROM centered WHERE abs(c) > 2
),
touching AS (
    SELECT a.die AS one, b.die AS other
    FROM (SELECT *, unnest(range(9)) AS step FROM bad) a
    JOIN bad b ON a.k = b.k AND b.x = a.x + step // 3 - 1 AND b.y = a.y + step % 3 - 1
),
reached (origin, die) AS (
    SELECT one, one FROM touching GROUP BY one HAVING min(other) = one
    UNION
    SELECT origin, other FROM reached JOIN touching ON one = die
)
SELECT unnest(k), arg_min(x, die) AS anchor_x, min(y) AS anchor_y, count(*) AS dies,
    min(x) AS x_min, max(x) AS x_max, max(y) AS y_max, max(abs(c)) AS peak_deviation
FROM bad JOIN (SELECT die, min(origin) AS origin FROM reached GROUP BY die) USING (die)
GROUP BY k, origin HAVING count(*) > 1
