WITH winners AS (
    SELECT * FROM (
        SELECT product_id, product_name, category, brand, price, __start_at, seq_no, 0 AS is_change
        FROM prior_dim_products SEMI JOIN product_changes USING (product_id)
        UNION ALL
        SELECT product_id, product_name, category, brand, price, changed_at, seq_no, 1
        FROM product_changes
    )
    QUALIFY row_number() OVER (
        PARTITION BY product_id, __start_at ORDER BY is_change DESC, seq_no DESC
    ) = 1
)
SELECT product_id, product_name, category, brand, price, __start_at,
    lead(__start_at) OVER (PARTITION BY product_id ORDER BY __start_at) AS __end_at
FROM winners
UNION ALL
SELECT product_id, product_name, category, brand, price, __start_at, __end_at
FROM prior_dim_products ANTI JOIN product_changes USING (product_id)
