WITH faulty AS (
    SELECT product_id FROM (SELECT DISTINCT * FROM prior_dim_products)
    QUALIFY __end_at <= __start_at OR __end_at IS DISTINCT FROM
        lead(__start_at) OVER (PARTITION BY product_id ORDER BY __start_at, seq_no)
),
winners AS (
    SELECT * FROM prior_dim_products SEMI JOIN faulty USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id, __start_at ORDER BY seq_no DESC) = 1
)
SELECT product_id, product_name, category, brand, price, __start_at,
    coalesce(
        lead(__start_at) OVER (PARTITION BY product_id ORDER BY __start_at),
        if(__end_at > __start_at, __end_at, NULL)
    ) AS __end_at
FROM winners
UNION ALL
SELECT product_id, product_name, category, brand, price, __start_at, __end_at
FROM prior_dim_products ANTI JOIN faulty USING (product_id)
