SELECT unnest(k), x, y, v AS rh_measurement, count(*) OVER m AS measurement_count,
    min(started) OVER m AS measurement_series_start_time, 'silver' AS layer
FROM (SELECT k, x, y, max(v) AS v, min(started) AS started FROM points GROUP BY ALL)
WINDOW m AS (PARTITION BY k)
