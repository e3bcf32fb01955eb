SELECT customer_id, full_name, email, domains, city, region_id,
    (SELECT max(loaded_at) FROM raw_customers) AS create_date,
    (SELECT max(loaded_at) FROM raw_customers) AS update_date
FROM current_customers
