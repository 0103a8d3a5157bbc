SELECT wafer_nr, serial_number, measurement_session, measurement_series, series_suffix,
    measurement_name, chip, x, y, v AS rh_measurement, started AS measurement_series_start_time
FROM points
