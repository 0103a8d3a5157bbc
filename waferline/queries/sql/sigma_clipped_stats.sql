WITH RECURSIVE clipped (k, step, v) AS (
    SELECT k, 0, v FROM dies
    UNION ALL
    SELECT k, step + 1, v
    FROM (
        SELECT *, coalesce(abs(v - avg(v) OVER m) > 3 * stddev_samp(v) OVER m, false) AS stray
        FROM clipped WINDOW m AS (PARTITION BY k)
    )
    QUALIFY bool_or(stray) OVER (PARTITION BY k) AND NOT stray
),
kept AS (SELECT * FROM clipped QUALIFY step = max(step) OVER (PARTITION BY k))
SELECT unnest(k), step AS rounds, count(*) AS kept_dies, n - count(*) AS removed_dies,
    avg(v) AS clipped_mean, max(v) - min(v) AS clipped_spread,
    if(max(v) - min(v) < 10, 'PASS', 'FAIL') AS clipped_status
FROM kept JOIN map_stats USING (k) GROUP BY k, step, n
