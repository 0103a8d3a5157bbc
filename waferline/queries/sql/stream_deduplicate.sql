SELECT DISTINCT wafer_nr, measurement_session, measurement_series, measurement_name, chip,
    serial_number, x, y, v AS rh_measurement, started AS measurement_series_start_time
FROM points
