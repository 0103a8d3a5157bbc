SELECT unnest(k), x, y, count(*) AS readings, max(v) AS max_value, avg(v) AS mean_value,
    first(v ORDER BY ingested_at DESC, v DESC) AS latest_value, max(v) - min(v) AS value_range
FROM readings GROUP BY k, x, y HAVING count(*) > 1
