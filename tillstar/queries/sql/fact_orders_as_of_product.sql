SELECT order_id, o.product_id, order_date, total_amount,
    changed_at AS version_start_at, product_name, brand, price
FROM current_orders o
ASOF LEFT JOIN product_versions v ON v.product_id = o.product_id AND order_date >= changed_at
