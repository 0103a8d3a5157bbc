WITH sites AS (
    SELECT chip, (wafer_nr, measurement_session, measurement_series, x, y) AS site,
        measurement_name AS label, max(v) AS v
    FROM source
    WHERE process = 'Prober' AND series_suffix = 'L3' AND isfinite(v)
        AND x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
)
SELECT a.chip AS product, a.label AS name_a, b.label AS name_b, count(*) AS sites,
    if(count(DISTINCT a.v) > 1 AND count(DISTINCT b.v) > 1, corr(a.v, b.v), NULL) AS correlation
FROM sites a JOIN sites b ON a.chip = b.chip AND a.site = b.site AND a.label < b.label
GROUP BY ALL
