WITH per_day AS (
    SELECT chip, run_date, count(*) AS maps, count(*) FILTER (passes) AS passed
    FROM verdicts GROUP BY ALL
)
SELECT a.chip, a.run_date, a.maps, a.passed, a.passed / a.maps AS pass_rate,
    sum(b.maps)::BIGINT AS maps_7d, sum(b.passed) / sum(b.maps) AS pass_rate_7d
FROM per_day a
JOIN per_day b ON a.chip = b.chip AND b.run_date BETWEEN a.run_date - 6 AND a.run_date
GROUP BY ALL
