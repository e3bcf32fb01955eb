WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_id ORDER BY changed_at)
            - row_number() OVER (PARTITION BY product_id, brand, price ORDER BY changed_at) AS run
    FROM product_versions
)
SELECT product_id,
    arg_max_null(product_name, changed_at) AS product_name,
    arg_max_null(category, changed_at) AS category,
    brand, price,
    min(changed_at) AS __start_at,
    lead(min(changed_at)) OVER (PARTITION BY product_id ORDER BY min(changed_at)) AS __end_at,
    count(*) AS version_count
FROM numbered
GROUP BY product_id, brand, price, run
