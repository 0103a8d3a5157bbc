SELECT * FROM measurements WHERE value_real IS NOT NULL
