SELECT order_id, order_date, year, quantity, total_amount,
    dim_customer_key, dim_product_key, first_loaded_at
FROM order_facts
JOIN (SELECT order_id, min(loaded_at) AS first_loaded_at FROM raw_orders GROUP BY order_id)
    USING (order_id)
