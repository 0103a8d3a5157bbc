WITH compared AS (
    SELECT k, chip, x, y, max(v) AS v,
        max(v) FILTER (ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00') AS earlier
    FROM readings GROUP BY ALL
),
ends AS (SELECT k, min([x, y]) AS a, max([x, y]) AS b FROM dies GROUP BY k),
maps AS (
    SELECT k, chip, count(earlier) AS dies_before, count(*) AS dies_after,
        bool_or(earlier IS DISTINCT FROM v) AS differs,
        bool_or((b[1] - a[1])::BIGINT * (y - a[2]) <> (b[2] - a[2])::BIGINT * (x - a[1])) AS area
    FROM compared JOIN ends USING (k) GROUP BY ALL
)
SELECT unnest(k),
    CASE WHEN dies_before = 0 THEN 'new' WHEN differs THEN 'changed' ELSE 'unchanged' END
        AS outcome,
    dies_before, dies_after, differs AND area AND xmin IS NOT NULL AS redrawn
FROM maps LEFT JOIN chip_limits USING (chip)
