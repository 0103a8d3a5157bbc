WITH offered AS (
    SELECT k, x + step // 3 - 1 AS x, y + step % 3 - 1 AS y, v AS beside
    FROM (SELECT *, unnest([0, 1, 2, 3, 5, 6, 7, 8]) AS step FROM dies)
)
SELECT unnest(k), x, y, count(*)::INT AS neighbours, median(beside) AS local_median,
    v - median(beside) AS residual
FROM dies JOIN offered USING (k, x, y)
GROUP BY k, x, y, v HAVING count(*) >= 3 AND abs(v - median(beside)) > 1
