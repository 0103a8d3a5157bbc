SELECT unnest(k), count(*) OVER m AS measurement_count,
    min(started) OVER m AS measurement_series_start_time, x, y, v AS rh_measurement
FROM (SELECT k, x, y, avg(v) AS v, min(started) AS started FROM points GROUP BY ALL)
WINDOW m AS (PARTITION BY k)
