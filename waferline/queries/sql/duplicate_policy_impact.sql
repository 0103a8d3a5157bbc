WITH kept AS (
    SELECT k, count(*) AS n, max(v) AS a, avg(v) AS b,
        first(v ORDER BY ingested_at DESC, v DESC) AS c
    FROM readings GROUP BY k, x, y
),
maps AS (
    SELECT k, count(*) FILTER (n > 1) AS repeated_dies,
        if(max(a) - min(a) < 10, 'PASS', 'FAIL') AS status_by_max,
        if(max(b) - min(b) < 10, 'PASS', 'FAIL') AS status_by_mean,
        if(max(c) - min(c) < 10, 'PASS', 'FAIL') AS status_by_latest
    FROM kept GROUP BY k
)
SELECT unnest(k), * EXCLUDE (k),
    status_by_max <> status_by_mean OR status_by_max <> status_by_latest AS policy_decides
FROM maps WHERE repeated_dies > 0
