-- DuckDB maps one letter to one letter, so the sharp s is spelled out first.
SELECT product_id, brand, upper(replace(brand, 'ß', 'ss')) AS brand_upper FROM raw_products
