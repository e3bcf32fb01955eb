SELECT dataset, loaded_at, source_file,
    count(*) AS row_count, min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no
FROM (
    SELECT 'orders' AS dataset, loaded_at, source_file, seq_no FROM raw_orders
    UNION ALL SELECT 'customers', loaded_at, source_file, seq_no FROM raw_customers
    UNION ALL SELECT 'products', loaded_at, source_file, seq_no FROM raw_products
)
GROUP BY ALL
