WITH supplied AS (
    SELECT 'orders' AS dataset, order_id AS record_id, NULL::TIMESTAMPTZ AS __start_at,
        seq_no, loaded_at
    FROM raw_orders WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'customers', customer_id, NULL, seq_no, loaded_at
    FROM raw_customers WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'products', product_id, changed_at, seq_no, loaded_at FROM product_changes
),
withdrawn AS (
    SELECT loaded_at FROM raw_orders
    UNION SELECT loaded_at FROM raw_customers
    UNION SELECT loaded_at FROM raw_products
    ORDER BY loaded_at DESC LIMIT 1 OFFSET 1
),
suppliers AS (
    SELECT dataset, record_id, __start_at, max(seq_no) AS old_seq_no,
        max(seq_no) FILTER (loaded_at NOT IN (FROM withdrawn)) AS new_seq_no
    FROM supplied GROUP BY ALL
),
ends AS (
    SELECT *,
        lead(__start_at) OVER (PARTITION BY dataset, record_id ORDER BY __start_at) AS old_end,
        lead(if(new_seq_no IS NULL, NULL, __start_at)) OVER (
            PARTITION BY dataset, record_id, new_seq_no IS NULL ORDER BY __start_at
        ) AS __end_at
    FROM suppliers
)
SELECT dataset, record_id, __start_at,
    CASE
        WHEN new_seq_no IS NULL THEN 'removed'
        WHEN new_seq_no <> old_seq_no THEN 'restored'
        WHEN __end_at IS DISTINCT FROM old_end THEN 'extended'
    END AS outcome,
    old_seq_no, new_seq_no, __end_at
FROM ends WHERE outcome IS NOT NULL
