SELECT customer_id, min(loaded_at) AS create_date, count(*) AS order_count
FROM current_orders ANTI JOIN prior_dim_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
