SELECT b.customer_id, b.full_name, b.email, b.domains, b.city, b.region_id,
    coalesce(s.create_date, (SELECT max(loaded_at) FROM raw_customers)) AS create_date,
    (SELECT max(loaded_at) FROM raw_customers) AS update_date,
    s.dim_customer_key AS kept_key
FROM current_customers b LEFT JOIN prior_dim_customers s USING (customer_id)
UNION ALL
SELECT customer_id, full_name, email, string_split(email, '@')[2], city, region_id,
    create_date, update_date, dim_customer_key
FROM prior_dim_customers ANTI JOIN current_customers USING (customer_id)
