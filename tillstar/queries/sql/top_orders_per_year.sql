SELECT year,
    row_number() OVER (PARTITION BY year ORDER BY total_amount DESC, order_id)::INT AS place,
    order_id, customer_id, total_amount
FROM current_orders
WHERE total_amount IS NOT NULL
QUALIFY place <= 10
