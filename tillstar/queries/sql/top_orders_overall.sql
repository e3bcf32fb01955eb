SELECT row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id)::INT AS place,
    order_id, customer_id, full_name, total_amount
FROM current_orders LEFT JOIN current_customers USING (customer_id)
QUALIFY place <= 10
ORDER BY place
