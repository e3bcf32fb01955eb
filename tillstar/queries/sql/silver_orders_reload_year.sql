SELECT order_id, order_date, year, total_amount, seq_no, loaded_at
FROM order_rows
WHERE year = 2024 OR loaded_at < (SELECT max(loaded_at) FROM raw_orders)
