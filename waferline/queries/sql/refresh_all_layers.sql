WITH ends AS (SELECT k, min([x, y]) AS a, max([x, y]) AS b FROM dies GROUP BY k),
drawable AS (
    SELECT DISTINCT k FROM dies JOIN ends USING (k) JOIN chip_limits USING (chip)
    WHERE (b[1] - a[1])::BIGINT * (y - a[2]) <> (b[2] - a[2])::BIGINT * (x - a[1])
)
SELECT run_date AS prediction_date, count(m.k.wafer_nr) AS total_substrates,
    count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS failed,
    round(avg(round(score * 100))) / 100 AS avg_quality_score,
    round(avg(mean)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_measurement_value,
    round(avg(n)) AS avg_points_per_wafer, count(d.k) AS drawable_maps
FROM verdicts m LEFT JOIN drawable d ON m.k = d.k GROUP BY run_date ORDER BY run_date DESC
