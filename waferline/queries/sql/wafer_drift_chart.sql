WITH charted AS (
    SELECT k, mid, if(count(*) OVER w >= 5, avg(mid) OVER w, NULL) AS baseline_mean,
        if(count(*) OVER w >= 5, stddev_samp(mid) OVER w, NULL) AS baseline_sd
    FROM runs WHERE run_count > 1
    WINDOW w AS (
        PARTITION BY chip, k.wafer_nr ORDER BY run ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
)
SELECT unnest(k), mid AS median_value, baseline_mean, baseline_sd,
    coalesce(abs(mid - baseline_mean) > 3 * baseline_sd, false) AS out_of_control
FROM charted
