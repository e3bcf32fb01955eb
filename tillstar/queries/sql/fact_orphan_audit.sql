SELECT year, count(*) AS row_count,
    count(*) - count(dim_customer_key) AS null_customer_keys,
    count(dim_customer_key)
        FILTER (dim_customer_key NOT IN (SELECT dim_customer_key FROM prior_dim_customers))
        AS dangling_customer_keys,
    count(*) - count(dim_product_key) AS null_product_keys,
    count(dim_product_key)
        FILTER (dim_product_key NOT IN (SELECT product_id FROM prior_dim_products))
        AS dangling_product_keys,
    count(order_id) - count(DISTINCT order_id) AS surplus_rows
FROM stored_facts
GROUP BY year
