SELECT order_id, customer_id, loaded_at AS order_loaded_at, resolved_at
FROM current_orders
LEFT JOIN (SELECT customer_id, min(loaded_at) AS resolved_at FROM raw_customers GROUP BY ALL)
    USING (customer_id)
WHERE customer_id IS NOT NULL AND (resolved_at IS NULL OR resolved_at > loaded_at)
