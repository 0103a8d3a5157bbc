SELECT unnest(k), sum(n)::BIGINT AS readings, count(*) AS positions,
    count(*) FILTER (n > 1) AS repeated_positions,
    count(*) FILTER (different > 1) AS conflicting_positions,
    if(max(n) = 1, 'accepted', 'quarantined') AS outcome
FROM (SELECT k, x, y, count(*) AS n, count(DISTINCT v) AS different FROM points GROUP BY ALL)
GROUP BY k
