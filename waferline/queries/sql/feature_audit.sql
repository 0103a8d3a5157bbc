WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY record_id) AS copies,
        coalesce([e.rh FOR e IN wafer_map IF isfinite(e.rh)], []) AS vs
    FROM wafer_features
),
found AS (
    SELECT record_id, substrate_id, unnest([
        if(copies > 1, 'repeated', NULL),
        if(substrate_id IS NULL, 'no_substrate', NULL),
        if(len(vs) = 0, 'no_values', NULL),
        if(measurement_count = coalesce(len(wafer_map), 0), NULL, 'count'),
        if(len(vs) = 0 OR abs(min_value - list_min(vs)) <= 0.001, NULL, 'min'),
        if(len(vs) = 0 OR abs(max_value - list_max(vs)) <= 0.001, NULL, 'max'),
        if(len(vs) = 0 OR abs(mean_value - list_avg(vs)) <= 0.001, NULL, 'mean'),
        if(
            len([e FOR e IN wafer_map_normalized IF e.rh BETWEEN 0 AND 1])
                = len(wafer_map_normalized),
            NULL, 'scale'
        )
    ]) AS problem
    FROM records
)
SELECT DISTINCT record_id, problem, substrate_id FROM found WHERE problem IS NOT NULL
