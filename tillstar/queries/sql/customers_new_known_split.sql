SELECT customer_id, dim_customer_key, create_date,
    CASE
        WHEN s.dim_customer_key IS NULL THEN 'new'
        WHEN b.seq_no IS NULL THEN 'absent'
        WHEN (s.full_name, s.email, s.city, s.region_id)
            IS NOT DISTINCT FROM (b.full_name, b.email, b.city, b.region_id) THEN 'unchanged'
        ELSE 'changed'
    END AS status
FROM prior_dim_customers s FULL JOIN current_customers b USING (customer_id)
