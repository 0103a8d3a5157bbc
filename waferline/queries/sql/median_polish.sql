-- Odd steps sweep the rows and even steps the columns.
WITH RECURSIVE polished (k, x, y, step, taken, residual) AS (
    SELECT k, x, y, 0, 0::DOUBLE, c FROM centered
    UNION ALL
    SELECT k, x, y, step + 1, median(residual) OVER line, residual - median(residual) OVER line
    FROM polished WHERE step < 10 WINDOW line AS (PARTITION BY k, if(step % 2 = 0, y, x))
),
steps AS (
    SELECT k, step, if(step % 2 = 1, 'row', 'column') AS axis, if(step % 2 = 1, y, x) AS coordinate,
        taken, count(*) AS n
    FROM polished WHERE step > 0 GROUP BY ALL
)
SELECT unnest(k), axis, coordinate, n AS dies, sum(taken) AS effect
FROM steps GROUP BY k, axis, coordinate, n
