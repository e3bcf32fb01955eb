SELECT * EXCLUDE (_rescued_data),
    CASE
        WHEN product_name IS NOT NULL THEN 'rule1'
        WHEN product_id IS NOT NULL THEN 'rule2'
        ELSE 'rule1,rule2'
    END AS failed_rules
FROM raw_products
WHERE product_id IS NULL OR product_name IS NULL
