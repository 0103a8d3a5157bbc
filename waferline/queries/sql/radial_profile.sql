WITH placed AS (
    SELECT *, (2 * x::HUGEINT - xmin - xmax) * (ymax - ymin + 1) AS a,
        (2 * y::HUGEINT - ymin - ymax) * (xmax - xmin + 1) AS b,
        (xmax - xmin + 1)::HUGEINT * (ymax - ymin + 1) AS edge
    FROM centered JOIN chip_limits USING (chip)
)
SELECT unnest(k), ring, count(*) AS dies, avg(v) AS mean_value, median(v) - mid AS median_offset
FROM (SELECT *, least(10 * (a * a + b * b) // (edge * edge), 9)::INT AS ring FROM placed)
GROUP BY k, ring, mid
