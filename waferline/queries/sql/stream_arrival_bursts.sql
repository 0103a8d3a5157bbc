WITH loads AS (
    SELECT measurement_session, ingested_at, count(*) AS n, count(*) - count(value_real) AS lacking,
        if(ingested_at > lag(ingested_at) OVER w + INTERVAL 2 HOURS, 1, 0) AS begins
    FROM measurements GROUP BY measurement_session, ingested_at
    WINDOW w AS (PARTITION BY measurement_session ORDER BY ingested_at)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY measurement_session ORDER BY ingested_at) AS burst
    FROM loads
)
SELECT measurement_session, min(ingested_at) AS first_at, max(ingested_at) AS last_at,
    sum(n)::BIGINT AS row_count, sum(lacking)::BIGINT AS null_values
FROM numbered GROUP BY measurement_session, burst
