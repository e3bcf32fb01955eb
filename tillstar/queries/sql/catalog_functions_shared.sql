-- DuckDB maps one letter to one letter, so the sharp s is spelled out first.
SELECT order_id, year::DOUBLE AS year, upper(replace(brand, 'ß', 'ss')) AS brand_upper,
    price * 0.90::DOUBLE AS discounted_price
FROM current_orders LEFT JOIN current_products USING (product_id)
WHERE year = 2024
