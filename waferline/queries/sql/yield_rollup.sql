SELECT grain, if(grain = 'all', NULL, chip) AS chip,
    if(grain IN ('session', 'month'), date_trunc('month', run_date)::DATE, NULL) AS run_month,
    if(grain = 'session', k.measurement_session, NULL) AS measurement_session,
    count(*) AS maps, count(*) FILTER (passes) AS passed, count(DISTINCT k.wafer_nr) AS wafers,
    sum(n)::BIGINT AS dies, sum(mean * n) / sum(n) AS mean_value
FROM (SELECT *, unnest(['session', 'month', 'chip', 'all']) AS grain FROM verdicts)
GROUP BY 1, 2, 3, 4
