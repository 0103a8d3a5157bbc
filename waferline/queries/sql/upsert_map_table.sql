WITH both_sides AS (
    SELECT unnest(k), count(DISTINCT (x, y)) AS fresh_count, min(started) AS fresh_start
    FROM points GROUP BY k
    UNION ALL BY NAME
    SELECT * EXCLUDE (wafer_map) FROM current_maps
)
SELECT wafer_nr, measurement_session, measurement_series, measurement_name, chip,
    CASE WHEN count(*) = 2 THEN 'replaced' WHEN count(map_id) = 1 THEN 'kept' ELSE 'inserted' END
        AS outcome,
    max(map_id) AS previous_map_id,
    coalesce(max(fresh_count), max(measurement_count)) AS measurement_count,
    coalesce(max(fresh_start), max(measurement_series_start_time)) AS measurement_series_start_time
FROM both_sides GROUP BY ALL
