WITH numbered AS (
    SELECT *,
        extract_no - row_number() OVER (
            PARTITION BY product_id, product_name, category, brand, price ORDER BY extract_no
        ) AS run
    FROM extract_rows JOIN extracts USING (snapshot_at)
    WHERE product_name IS NOT NULL
),
runs AS (
    SELECT product_id, product_name, category, brand, price,
        min(snapshot_at) AS __start_at, max(extract_no) + 1 AS extract_no
    FROM numbered
    GROUP BY product_id, product_name, category, brand, price, run
)
SELECT product_id, product_name, category, brand, price, __start_at, snapshot_at AS __end_at
FROM runs LEFT JOIN extracts USING (extract_no)
