SELECT row_number() OVER (ORDER BY min(loaded_at), product_id, changed_at) AS version_key,
    product_id, changed_at AS __start_at, min(loaded_at) AS first_loaded_at,
    arg_max_null(price, seq_no) AS price
FROM product_changes
GROUP BY product_id, changed_at
