WITH rescued AS (
    SELECT 'orders' AS dataset, _rescued_data AS content, source_file, loaded_at FROM raw_orders
    UNION ALL SELECT 'customers', _rescued_data, source_file, loaded_at FROM raw_customers
    UNION ALL SELECT 'products', _rescued_data, source_file, loaded_at FROM raw_products
),
named AS (
    SELECT *,
        unnest(CASE
            WHEN json_valid(content) AND starts_with(ltrim(content), '{') THEN json_keys(content)
            ELSE [NULL]
        END) AS field_name
    FROM rescued WHERE content IS NOT NULL
)
SELECT dataset, field_name, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM named
WHERE field_name IS DISTINCT FROM '_file_path'
GROUP BY ALL
