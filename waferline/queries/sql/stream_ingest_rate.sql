SELECT to_timestamp((floor(epoch(ingested_at) / 21600) - back) * 21600) AS period_start,
    chip AS product, count(*) AS row_count,
    count(*) FILTER (v IS NULL OR NOT isfinite(v)) AS bad_values,
    count(*) FILTER (ingested_at > started + INTERVAL 720 HOURS) AS late_rows
FROM (SELECT *, unnest(range(4)) AS back FROM source) GROUP BY ALL
