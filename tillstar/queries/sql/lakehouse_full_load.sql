SELECT order_id, order_date, year, total_amount, c.customer_id, full_name, domains,
    p.product_id AS dim_product_key, product_name, price * 0.90::DOUBLE AS discounted_price
FROM current_orders o
LEFT JOIN current_customers c ON c.customer_id = o.customer_id
LEFT JOIN current_products p ON p.product_id = o.product_id
