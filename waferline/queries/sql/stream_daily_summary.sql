SELECT run_date AS prediction_date, count(substrate_id) AS total_substrates,
    count(*) FILTER (status = 'PASS') AS passed, count(*) FILTER (status = 'FAIL') AS failed,
    avg(score) FILTER (isfinite(min_value) AND isfinite(max_value)) AS avg_quality_score
FROM (SELECT DISTINCT ON (record_id) * FROM scored_features) GROUP BY run_date
