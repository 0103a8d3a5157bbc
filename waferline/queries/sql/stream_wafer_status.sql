SELECT unnest(k), n AS measurement_count, mean AS mean_value, lo AS min_value, hi AS max_value,
    status AS wafer_status, score AS quality_score, last_ingested_at
FROM verdicts
JOIN (SELECT k, max(ingested_at) AS last_ingested_at FROM readings GROUP BY k) USING (k)
