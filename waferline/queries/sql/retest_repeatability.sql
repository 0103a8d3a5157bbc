WITH pairs AS (
    SELECT k, lag(k) OVER (PARTITION BY chip, k.wafer_nr ORDER BY run) AS earlier
    FROM runs QUALIFY run > 1
)
SELECT unnest(p.k), earlier.measurement_session AS previous_session,
    earlier.measurement_series AS previous_series, count(a.v) AS shared_dies,
    avg(b.v - a.v) AS mean_difference, sqrt(avg((b.v - a.v) ** 2)) AS rms_difference,
    max(abs(b.v - a.v)) AS max_difference
FROM pairs p JOIN dies b ON b.k = p.k LEFT JOIN dies a ON a.k = earlier AND a.x = b.x AND a.y = b.y
GROUP BY p.k, earlier
