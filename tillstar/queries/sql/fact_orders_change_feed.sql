WITH earlier_orders AS (
    SELECT * FROM order_rows
    WHERE order_id IS NOT NULL AND loaded_at < (SELECT max(loaded_at) FROM raw_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq_no DESC) = 1
),
differing AS (
    SELECT order_id, order_date, year, quantity, total_amount, dim_customer_key, dim_product_key
    FROM order_facts
    EXCEPT
    SELECT order_id, order_date, year, quantity, total_amount,
        (SELECT min(dim_customer_key) FROM prior_dim_customers WHERE customer_id = o.customer_id),
        (SELECT min(product_id) FROM prior_dim_products WHERE product_id = o.product_id)
    FROM earlier_orders o
)
SELECT if(order_id IN (SELECT order_id FROM earlier_orders), 'update', 'insert') AS change_type, *
FROM differing
