SELECT order_id, customer_id, product_id, order_text AS order_date, quantity, total_amount,
    order_time, min(loaded_at) AS first_loaded_at
FROM order_rows
GROUP BY ALL
