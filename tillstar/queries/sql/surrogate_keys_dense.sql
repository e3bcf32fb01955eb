SELECT customer_id,
    (SELECT coalesce(max(dim_customer_key), 0) FROM prior_dim_customers)
        + row_number() OVER (ORDER BY customer_id) AS dim_customer_key
FROM current_customers ANTI JOIN prior_dim_customers USING (customer_id)
