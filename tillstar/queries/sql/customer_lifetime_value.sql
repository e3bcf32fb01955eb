SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT customer_id, count(order_id) AS order_count, count(DISTINCT product_id) AS product_count,
        round(coalesce(fsum(total_amount), 0), 2) AS revenue,
        min(order_date) AS first_order_at, max(order_date) AS last_order_at
    FROM current_customers LEFT JOIN current_orders USING (customer_id)
    GROUP BY customer_id
)
