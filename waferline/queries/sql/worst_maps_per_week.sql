WITH ranked AS (
    SELECT *, date_trunc('week', run_date)::DATE AS week_start,
        row_number() OVER (
            PARTITION BY chip, date_trunc('week', run_date)
            ORDER BY score, hi - lo DESC, k.wafer_nr NULLS LAST, k.measurement_session NULLS LAST,
                k.measurement_series NULLS LAST
        )::INT AS review_rank
    FROM verdicts
)
SELECT unnest(k), week_start, review_rank, score AS quality_score, hi - lo AS spread
FROM ranked WHERE review_rank <= 5
