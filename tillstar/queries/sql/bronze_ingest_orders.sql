SELECT order_id, customer_id, product_id, order_date, quantity, total_amount,
    seq_no, loaded_at, source_file, NULL::VARCHAR AS _rescued_data
FROM raw_orders
