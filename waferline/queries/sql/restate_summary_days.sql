WITH early_dies AS (
    SELECT k, x, y, max(v) AS v, min(started) AS started FROM readings
    WHERE ingested_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY ALL
),
both_sides AS (
    SELECT true AS early, timezone('UTC', min(started))::DATE AS run_date,
        max(v) - min(v) < 10 AS passes
    FROM early_dies GROUP BY k
    UNION ALL
    SELECT false, run_date, passes FROM verdicts
)
SELECT run_date AS prediction_date,
    count(*) FILTER (early AND passes) AS passed_before,
    count(*) FILTER (early AND NOT passes) AS failed_before,
    count(*) FILTER (NOT early AND passes) AS passed_after,
    count(*) FILTER (NOT early AND NOT passes) AS failed_after
FROM both_sides GROUP BY run_date
HAVING passed_before <> passed_after OR failed_before <> failed_after
