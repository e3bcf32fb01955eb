SELECT dataset,
    count(seq_no) AS bronze_rows,
    count(seq_no) - count(DISTINCT seq_no) AS copy_rows,
    count(DISTINCT seq_no) FILTER (gold_key IS NULL) AS rejected_rows,
    count(DISTINCT seq_no) FILTER (gold_key IS NOT NULL) - count(DISTINCT gold_key)
        AS superseded_rows,
    count(DISTINCT gold_key) AS gold_rows
FROM (VALUES ('orders'), ('customers'), ('products')) datasets(dataset)
LEFT JOIN (
    SELECT 'orders' AS dataset, seq_no, order_id AS gold_key FROM raw_orders
    UNION ALL SELECT 'customers', seq_no, customer_id FROM raw_customers
    UNION ALL
    SELECT 'products', seq_no,
        CASE WHEN product_name IS NOT NULL THEN epoch_us(changed_at) || ' ' || product_id END
    FROM raw_products
) USING (dataset)
GROUP BY dataset
