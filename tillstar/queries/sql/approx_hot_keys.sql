SELECT key_column, key_value, count(*) AS estimated_rows,
    (SELECT count(*) FROM raw_orders) AS total_rows
FROM (
    SELECT 'customer_id' AS key_column, customer_id AS key_value FROM raw_orders
    UNION ALL SELECT 'product_id', product_id FROM raw_orders
)
WHERE key_value IS NOT NULL
GROUP BY key_column, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM raw_orders)
