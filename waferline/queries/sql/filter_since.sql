SELECT * FROM measurements
WHERE measurement_series_start_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
