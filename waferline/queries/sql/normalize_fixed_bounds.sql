SELECT unnest(k), x, y, (c + 2) / 4 AS both_fixed,
    coalesce((c + 2) / nullif(max(c) OVER m + 2, 0), 0) AS low_fixed,
    coalesce((c - min(c) OVER m) / nullif(2 - min(c) OVER m, 0), 0) AS high_fixed
FROM centered WINDOW m AS (PARTITION BY k)
