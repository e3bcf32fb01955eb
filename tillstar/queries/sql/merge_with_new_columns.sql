SELECT customer_id, s.full_name,
    CASE WHEN b.seq_no IS NULL THEN s.email ELSE b.email END AS email, b.city, b.region_id
FROM prior_dim_customers s FULL JOIN current_customers b USING (customer_id)
