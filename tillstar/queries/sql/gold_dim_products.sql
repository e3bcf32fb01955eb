SELECT product_id, product_name, category, brand, price, price * 0.90::DOUBLE AS discounted_price,
    changed_at AS __start_at,
    lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS __end_at
FROM product_versions
