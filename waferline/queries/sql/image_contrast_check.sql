WITH ranked AS (
    SELECT k, if(hi = lo, 0, floor(255 * (v - lo) / (hi - lo)))::INT AS grey,
        row_number() OVER (PARTITION BY k ORDER BY v) AS place, count(*) OVER (PARTITION BY k) AS n
    FROM centered
),
maps AS (
    SELECT k, count(DISTINCT grey)::INT AS levels_used,
        min(grey) FILTER (20 * place >= n) AS low_level,
        min(grey) FILTER (20 * place >= 19 * n) AS high_level
    FROM ranked GROUP BY k
)
SELECT unnest(k), levels_used, low_level, high_level, high_level - low_level < 32 AS washed_out
FROM maps
