SELECT dataset, loaded_at, rule_name,
    count(*) FILTER (passed) AS passed_rows, count(*) FILTER (passed IS NOT true) AS failed_rows
FROM (
    SELECT 'products', loaded_at, 'rule1', product_id IS NOT NULL FROM raw_products
    UNION ALL SELECT 'products', loaded_at, 'rule2', product_name IS NOT NULL FROM raw_products
    UNION ALL SELECT 'orders', loaded_at, 'valid_id', order_id IS NOT NULL FROM raw_orders
    UNION ALL SELECT 'orders', loaded_at, 'valid_amount', total_amount >= 0 FROM raw_orders
    UNION ALL SELECT 'customers', loaded_at, 'valid_id', customer_id IS NOT NULL FROM raw_customers
    UNION ALL SELECT 'customers', loaded_at, 'valid_email', email LIKE '%@%' FROM raw_customers
) judged(dataset, loaded_at, rule_name, passed)
GROUP BY ALL
