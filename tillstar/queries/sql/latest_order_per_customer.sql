SELECT customer_id, order_id, order_date, product_id, total_amount,
    count(*) OVER (PARTITION BY customer_id) AS order_count
FROM current_orders
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, seq_no DESC
) = 1
