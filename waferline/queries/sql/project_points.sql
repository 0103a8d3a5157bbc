SELECT * EXCLUDE (k) RENAME (v AS rh_measurement, started AS measurement_series_start_time)
FROM source
