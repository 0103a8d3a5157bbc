SELECT * FROM measurements WHERE product IN (SELECT product FROM product_rules)
