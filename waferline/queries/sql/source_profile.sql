SELECT chip AS product, process, measurement_name, count(*) AS row_count,
    count(*) FILTER (v IS NULL) AS null_values,
    count(*) FILTER (NOT isfinite(v)) AS nonfinite_values,
    count(*) FILTER (x IS NULL OR y IS NULL) AS no_position,
    count(*) FILTER (wafer_nr IS NULL OR measurement_session IS NULL OR measurement_series IS NULL)
        AS no_key,
    count(*) FILTER (started IS NULL) AS no_start,
    count(*) - count(DISTINCT (k, serial_number, series_suffix, x, y, v, started)) AS repeated_rows,
    min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value
FROM source GROUP BY ALL
