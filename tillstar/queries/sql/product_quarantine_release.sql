SELECT * EXCLUDE (_rescued_data) FROM raw_products
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
UNION ALL
SELECT q.* EXCLUDE (_rescued_data) REPLACE (v.product_name AS product_name)
FROM raw_products q
ASOF JOIN product_versions v ON v.product_id = q.product_id AND q.changed_at >= v.changed_at
WHERE q.product_name IS NULL
