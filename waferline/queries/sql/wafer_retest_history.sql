SELECT unnest(k), run::INT AS run_number, status AS wafer_status,
    lag(status) OVER w AS previous_status, mean - lag(mean) OVER w AS mean_shift,
    (epoch_us(started) - epoch_us(lag(started) OVER w)) / 3600e6 AS hours_since
FROM runs WHERE run_count > 1 WINDOW w AS (PARTITION BY chip, k.wafer_nr ORDER BY run)
