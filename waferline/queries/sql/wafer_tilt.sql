WITH moments AS (
    SELECT k, avg(x) AS mx, avg(y) AS my, avg(v) AS mv,
        count(*) * sum(x::HUGEINT * x) - sum(x) * sum(x) AS xx,
        count(*) * sum(x::HUGEINT * y) - sum(x) * sum(y) AS xy,
        count(*) * sum(y::HUGEINT * y) - sum(y) * sum(y) AS yy,
        count(*) ** 2 * covar_pop(x, v) AS xv, count(*) ** 2 * covar_pop(y, v) AS yv
    FROM dies GROUP BY k
),
fitted AS (
    SELECT k, (xv * yy - yv * xy) / nullif(xx * yy - xy * xy, 0) AS slope_x,
        (yv * xx - xv * xy) / nullif(xx * yy - xy * xy, 0) AS slope_y,
        v - mv - slope_x * (x - mx) - slope_y * (y - my) AS r
    FROM dies JOIN moments USING (k)
)
SELECT unnest(k), count(*) AS dies, slope_x, slope_y, sqrt(avg(r * r)) AS residual_rms,
    max(r) - min(r) AS residual_spread
FROM fitted GROUP BY k, slope_x, slope_y
