WITH timely AS (
    SELECT * FROM readings
    WINDOW earlier AS (
        ORDER BY date_trunc('month', timezone('UTC', ingested_at))
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
    QUALIFY coalesce(started > max(started) OVER earlier - INTERVAL 720 HOURS, true)
)
SELECT unnest(k), started AS measurement_series_start_time, count(*) AS measurement_count,
    max(v) - min(v) AS spread, if(max(v) - min(v) < 10, 'PASS', 'FAIL') AS wafer_status
FROM (SELECT k, started, x, y, max(v) AS v FROM timely GROUP BY ALL)
WHERE started <= (SELECT max(started) FROM readings) - INTERVAL 720 HOURS
GROUP BY k, started
