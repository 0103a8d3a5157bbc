SELECT * FROM measurements SEMI JOIN product_rules USING (product, measurement_name)
