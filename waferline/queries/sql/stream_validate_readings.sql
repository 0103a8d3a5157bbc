WITH judged AS (
    SELECT *,
        CASE
            WHEN started IS NULL THEN 'no_start'
            WHEN v IS NULL THEN 'no_value'
            WHEN NOT isfinite(v) THEN 'not_finite'
            WHEN x IS NULL OR y IS NULL THEN 'no_position'
            WHEN xmin IS NULL OR x < xmin OR x > xmax OR y < ymin OR y > ymax THEN 'off_grid'
            WHEN ingested_at > started + INTERVAL 720 HOURS THEN 'late'
        END AS reason
    FROM in_scope LEFT JOIN chip_limits USING (chip)
)
SELECT unnest(k), x, y, v AS rh_measurement, started AS measurement_series_start_time, ingested_at,
    reason
FROM judged WHERE reason IS NOT NULL
