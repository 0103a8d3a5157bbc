SELECT wafer_nr, measurement_session, measurement_series, measurement_name, chip, map_id,
    generated_at, len(wafer_map) AS entries, versions
FROM current_maps
