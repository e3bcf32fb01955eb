SELECT order_id, order_date, year, quantity, total_amount, dim_customer_key, dim_product_key,
    CASE WHEN order_id IN (SELECT order_id FROM stored_facts) THEN 'updated' ELSE 'inserted' END
        AS origin
FROM order_facts
UNION ALL
SELECT order_id, order_date, year, quantity, total_amount, dim_customer_key, dim_product_key, 'kept'
FROM stored_facts ANTI JOIN order_facts USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq_no DESC) = 1
