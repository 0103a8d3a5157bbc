-- Views that the statements in this folder share. DuckDB evaluates only those that are used.
WITH source AS (
    SELECT * RENAME (
        input_substrate_name AS wafer_nr, product AS chip, x_input_substrate AS x,
        y_input_substrate AS y, value_real AS v, measurement_series_start_time AS started
    ),
    {
        'wafer_nr': input_substrate_name, 'measurement_session': measurement_session,
        'measurement_series': measurement_series, 'measurement_name': measurement_name,
        'chip': product
    } AS k
    FROM measurements
),
matching AS (
    SELECT s.* FROM source s
    JOIN product_rules r ON r.product = s.chip AND r.measurement_name = s.measurement_name
),
in_scope AS (SELECT * FROM matching WHERE process = 'Prober' AND series_suffix = 'L3'),
points AS (
    SELECT * FROM in_scope WHERE v IS NOT NULL AND started >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
readings AS (SELECT * FROM points WHERE isfinite(v) AND x IS NOT NULL AND y IS NOT NULL),
dies AS (SELECT k, chip, x, y, max(v) AS v, min(started) AS started FROM readings GROUP BY ALL),
centered AS (
    SELECT *, median(v) OVER m AS mid, min(v) OVER m AS lo, max(v) OVER m AS hi,
        v - median(v) OVER m AS c
    FROM dies WINDOW m AS (PARTITION BY k)
),
map_stats AS (
    SELECT k, chip, count(*) AS n, avg(v) AS mean, median(v) AS mid, min(v) AS lo, max(v) AS hi,
        min(started) AS started
    FROM dies GROUP BY ALL
),
-- Scores are rounded by way of their text, so that 1.005 gives 1.01.
verdicts AS (
    SELECT *, hi - lo < 10 AS passes, if(hi - lo < 10, 'PASS', 'FAIL') AS status,
        if(hi > 0, round((lo / hi * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE, 0) AS score,
        timezone('UTC', started)::DATE AS run_date
    FROM map_stats
),
runs AS (
    SELECT *, count(*) OVER w AS run_count,
        row_number() OVER (
            w ORDER BY started, k.measurement_session NULLS LAST, k.measurement_series NULLS LAST
        ) AS run
    FROM verdicts WHERE k.wafer_nr IS NOT NULL WINDOW w AS (PARTITION BY chip, k.wafer_nr)
),
wafer_labels AS (
    SELECT * FROM defect_labels WHERE wafer_nr IS NOT NULL AND defect_class IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wafer_nr ORDER BY labeled_at DESC, label_id DESC) = 1
),
stored_entries AS (
    SELECT map_id, wafer_nr, chip, e.x AS x, e.y AS y, e.rh AS v
    FROM (SELECT map_id, wafer_nr, chip, unnest(wafer_map) AS e FROM stored_maps)
),
stored_dies AS (
    SELECT *, v - median(v) OVER m AS c,
        coalesce((v - min(v) OVER m) / nullif(max(v) OVER m - min(v) OVER m, 0), 0) AS scaled
    FROM (
        SELECT map_id, chip, x, y, max(v) AS v FROM stored_entries
        WHERE isfinite(v) AND x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
    ) WINDOW m AS (PARTITION BY map_id)
),
stored_on_grid AS (
    SELECT * FROM stored_dies JOIN chip_limits USING (chip)
    WHERE x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
),
current_maps AS (
    SELECT *, count(*) OVER m AS versions FROM stored_maps
    WINDOW m AS (
        PARTITION BY wafer_nr, measurement_session, measurement_series, measurement_name, chip
    )
    QUALIFY row_number() OVER (m ORDER BY generated_at DESC, map_id DESC) = 1
),
scored_features AS (
    SELECT *, if(max_value - min_value < 10, 'PASS', 'FAIL') AS status,
        coalesce(round(try_cast(ratio::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, ratio) AS score,
        timezone('UTC', measurement_series_start_time)::DATE AS run_date
    FROM (SELECT *, if(max_value > 0, min_value / max_value * 100, 0) AS ratio FROM wafer_features)
)
