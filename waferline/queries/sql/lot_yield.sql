SELECT chip, if(len(parts) > 1, array_to_string(parts[:-2], '-'), k.wafer_nr) AS lot,
    count(*) FILTER (run = 1) AS wafers, count(*) FILTER (run = 2) AS retested,
    count(*) FILTER (run = 1 AND passes) AS passed_first,
    count(*) FILTER (run = run_count AND passes) AS passed_final,
    passed_final / wafers AS final_yield
FROM (SELECT *, string_split(k.wafer_nr, '-') AS parts FROM runs)
GROUP BY 1, 2
