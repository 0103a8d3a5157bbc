SELECT chip,
    CASE
        WHEN delay < 0 THEN 'early' WHEN delay <= 1 THEN 'hour' WHEN delay <= 24 THEN 'day'
        WHEN delay <= 7 * 24 THEN 'week' WHEN delay <= 30 * 24 THEN 'month' ELSE 'late'
    END AS delay_band,
    count(*) AS readings, count(DISTINCT k) AS maps, max(delay) AS max_delay_hours
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(started)) / 3600e6 AS delay FROM points)
GROUP BY ALL
