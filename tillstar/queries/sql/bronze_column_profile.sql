WITH cells AS (
    SELECT 'orders' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
listed AS (
    SELECT replace(table_name, 'raw_', '') AS dataset, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('raw_orders', 'raw_customers', 'raw_products')
)
SELECT dataset, column_name, count(cells.dataset) AS row_count,
    count(cells.dataset) - count(cell) AS null_count,
    count(DISTINCT CASE WHEN NOT is_text AND cell = '-0.0' THEN '0.0' ELSE cell END) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
    CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM listed LEFT JOIN cells USING (dataset, column_name)
GROUP BY dataset, column_name, is_text
