WITH judged AS (
    SELECT m.product,
        CASE
            WHEN value_real IS NULL THEN 'no_value'
            WHEN r.product IS NULL THEN 'product'
            WHEN process IS DISTINCT FROM 'Prober' THEN 'process'
            WHEN series_suffix IS DISTINCT FROM 'L3' THEN 'suffix'
            WHEN m.measurement_name IS DISTINCT FROM r.measurement_name THEN 'measurement_name'
            WHEN measurement_series_start_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'kept'
            ELSE 'start_time'
        END AS outcome
    FROM measurements m LEFT JOIN product_rules r ON m.product = r.product
)
SELECT product, outcome, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY product) AS product_share
FROM judged GROUP BY product, outcome
