SELECT product_id, product_name, category, brand, price,
    price * 0.90::DOUBLE AS discounted_price, __start_at
FROM prior_dim_products
WHERE __end_at IS NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY __start_at DESC, seq_no DESC) = 1
