WITH versions AS (
    SELECT product_id, changed_at,
        row_number() OVER (ORDER BY min(loaded_at), product_id, changed_at) AS version_key
    FROM product_changes
    GROUP BY product_id, changed_at
)
SELECT order_id, order_date, year, quantity, total_amount, version_key
FROM current_orders o
ASOF LEFT JOIN versions v ON v.product_id = o.product_id AND order_date >= changed_at
