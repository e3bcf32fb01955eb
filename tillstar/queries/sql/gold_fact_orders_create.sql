SELECT order_id, order_date, year, quantity, total_amount, dim_customer_key, dim_product_key, seq_no
FROM order_facts
