SELECT run_date AS prediction_date, count(substrate_id) AS total_substrates,
    count(*) FILTER (status = 'PASS') AS passed, count(*) FILTER (status = 'FAIL') AS failed,
    round(avg(round(score * 100))) / 100 AS avg_quality_score,
    coalesce(
        round(try_cast(avg(mean_value)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(mean_value)
    ) AS avg_measurement_value,
    round(avg(measurement_count)) AS avg_points_per_wafer
FROM scored_features GROUP BY run_date ORDER BY run_date DESC NULLS LAST
