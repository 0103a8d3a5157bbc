SELECT chip, threshold, count(*) AS maps, count(*) FILTER (hi - lo < threshold) AS passed,
    count(*) FILTER (hi - lo < threshold AND defect_class <> 'none') AS escapes,
    count(*) FILTER (hi - lo >= threshold AND defect_class = 'none') AS false_alarms
FROM (
    SELECT *, unnest(range(1, 21))::INT AS threshold
    FROM verdicts LEFT JOIN wafer_labels ON wafer_nr = k.wafer_nr
)
GROUP BY ALL
