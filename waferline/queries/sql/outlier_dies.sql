SELECT unnest(k), x, y, v AS rh_measurement, robust_z
FROM (
    SELECT *, c / nullif(1.4826 * median(abs(c)) OVER (PARTITION BY k), 0) AS robust_z FROM centered
)
WHERE abs(robust_z) > 6
