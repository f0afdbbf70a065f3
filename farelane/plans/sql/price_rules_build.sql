SELECT * FROM price_rules
