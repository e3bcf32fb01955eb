SELECT customer_id, full_name, email, domains, city, region_id, create_date, update_date
FROM current_customers JOIN (
    SELECT customer_id, min(loaded_at) AS create_date, max(loaded_at) AS update_date
    FROM raw_customers GROUP BY customer_id
) USING (customer_id)
