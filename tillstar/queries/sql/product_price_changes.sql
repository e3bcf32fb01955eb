SELECT *, new_price / nullif(old_price, 0) AS price_ratio,
    lag(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS previous_change_at
FROM (
    SELECT product_id, changed_at,
        lag(price) OVER (PARTITION BY product_id ORDER BY changed_at) AS old_price,
        price AS new_price
    FROM product_versions WHERE price IS NOT NULL
)
WHERE old_price <> new_price
