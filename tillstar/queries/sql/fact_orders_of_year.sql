SELECT order_id, year::DOUBLE AS year FROM current_orders WHERE year = 2024
