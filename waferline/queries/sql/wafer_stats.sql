SELECT unnest(k), process, series_suffix, count(*) AS measurement_count, avg(v) AS mean_value,
    min(v) AS min_value, max(v) AS max_value, min(started) AS measurement_series_start_time
FROM (
    SELECT k, process, series_suffix, x, y, max(v) AS v, min(started) AS started FROM source
    WHERE isfinite(v) AND x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
)
GROUP BY k, process, series_suffix
