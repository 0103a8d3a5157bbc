SELECT record_id, substrate_id, serial_number, measurement_session, series_suffix, measurement_name,
    status AS wafer_status, score AS quality_score, mean_value, min_value, max_value,
    measurement_count, 'PLACEHOLDER_MODEL_V1' AS model_version, 'gold' AS layer
FROM scored_features
