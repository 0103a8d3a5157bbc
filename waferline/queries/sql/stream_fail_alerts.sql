WITH running AS (
    SELECT k, ingested_at, count(*) OVER w AS n, max(v) OVER w - min(v) OVER w AS width
    FROM readings WINDOW w AS (PARTITION BY k ORDER BY ingested_at)
)
SELECT unnest(k), min(ingested_at) AS alert_at, min(n) AS readings_so_far, min(width) AS spread
FROM running WHERE width >= 10 GROUP BY k
