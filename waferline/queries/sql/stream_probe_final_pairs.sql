WITH taken AS (SELECT * FROM matching WHERE series_suffix = 'L3' AND isfinite(v))
SELECT DISTINCT serial_number, chip, p.started AS probe_start, p.v AS probe_value,
    f.started AS final_start, f.v AS final_value, f.v - p.v AS value_shift
FROM taken p JOIN taken f USING (serial_number, chip)
WHERE p.process = 'Prober' AND f.process = 'FinalTest'
    AND f.started BETWEEN p.started AND p.started + INTERVAL 720 HOURS
