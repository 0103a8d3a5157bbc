SELECT DISTINCT record_id, substrate_id, max_value - min_value AS spread,
    if(spread < 10, 'PASS', 'FAIL') AS old_status, if(spread < 8, 'PASS', 'FAIL') AS new_status,
    old_status <> new_status AS changed, 'SPREAD_8_V2' AS model_version
FROM wafer_features
