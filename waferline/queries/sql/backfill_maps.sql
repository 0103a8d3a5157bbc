WITH maps AS (
    SELECT k, count(DISTINCT (x, y)) AS n, min(started) AS earliest,
        count(DISTINCT (x, y)) FILTER (started >= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS held
    FROM in_scope WHERE v IS NOT NULL AND started IS NOT NULL GROUP BY k
)
SELECT unnest(k), if(held = 0, 'added', 'rebuilt') AS outcome, held AS count_before,
    n AS measurement_count, earliest AS measurement_series_start_time
FROM maps WHERE earliest < TIMESTAMPTZ '2026-01-01 00:00:00+00'
