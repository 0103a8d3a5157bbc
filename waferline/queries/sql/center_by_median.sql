SELECT unnest(k), x, y, v AS rh_measurement, mid AS median_value, c AS centered_value FROM centered
