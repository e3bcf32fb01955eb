SELECT order_id, total_amount,
    coalesce(f.dim_customer_key, -1) AS dim_customer_key,
    coalesce(listed_id, '-1') AS dim_product_key,
    CASE WHEN f.dim_customer_key IS NOT NULL THEN 'found'
        WHEN customer_id IS NULL THEN 'missing' ELSE 'unknown' END AS customer_match,
    CASE WHEN listed_id IS NOT NULL THEN 'found'
        WHEN product_id IS NULL THEN 'missing' ELSE 'unknown' END AS product_match
FROM order_facts f
LEFT JOIN (SELECT DISTINCT product_id AS listed_id FROM prior_dim_products WHERE __end_at IS NULL)
    ON listed_id = product_id
