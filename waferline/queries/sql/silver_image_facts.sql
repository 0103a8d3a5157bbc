WITH ends AS (SELECT k, min([x, y]) AS a, max([x, y]) AS b FROM dies GROUP BY k),
drawable AS (
    SELECT DISTINCT k FROM dies JOIN ends USING (k) JOIN chip_limits USING (chip)
    WHERE (b[1] - a[1])::BIGINT * (y - a[2]) <> (b[2] - a[2])::BIGINT * (x - a[1])
),
maps AS (SELECT k, count(DISTINCT (x, y)) AS n, min(started) AS started FROM points GROUP BY k)
SELECT unnest(m.k), d.k IS NOT NULL AS has_image, n AS measurement_count,
    started AS measurement_series_start_time, 'silver' AS layer
FROM maps m LEFT JOIN drawable d ON m.k = d.k
