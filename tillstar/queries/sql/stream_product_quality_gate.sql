SELECT product_id, product_name, category, brand, price, changed_at, seq_no
FROM raw_products
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
