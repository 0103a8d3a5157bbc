WITH timely AS (
    SELECT * FROM points
    WINDOW earlier AS (
        ORDER BY date_trunc('month', timezone('UTC', ingested_at))
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
    QUALIFY coalesce(started > max(started) OVER earlier - INTERVAL 720 HOURS, true)
)
SELECT unnest(k), started AS measurement_series_start_time, count(*) AS measurement_count,
    coalesce(sum(v) FILTER (isfinite(v)), 0) AS value_sum
FROM (SELECT k, started, x, y, max(v) AS v FROM timely GROUP BY ALL) GROUP BY k, started
