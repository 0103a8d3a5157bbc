WITH serials AS (SELECT k, min(serial_number) AS serial_number FROM readings GROUP BY k),
sums AS (SELECT k, sum(if(hi = lo, 0, (v - lo) / (hi - lo))) AS total FROM centered GROUP BY k)
SELECT k.wafer_nr AS substrate_id, k.measurement_session, k.measurement_series, k.measurement_name,
    chip, serial_number, 'L3' AS series_suffix, mean AS mean_value, lo AS min_value,
    hi AS max_value, n AS measurement_count, total AS normalized_sum,
    started AS measurement_series_start_time
FROM map_stats JOIN serials USING (k) JOIN sums USING (k)
