-- The terms that the other statements of this folder build on (DuckDB dialect).
WITH
order_texts AS (
    SELECT *, trim(order_date, ' ') AS written FROM raw_orders
),
order_rows AS (
    SELECT * EXCLUDE (order_date, written),
        order_date AS order_text,
        CASE
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d')
                THEN try_cast(written || ' 00:00:00Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(written || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[ T][\d:.]{8,}(Z|[+-]\d\d:\d\d)')
                THEN try_cast(written AS TIMESTAMPTZ)
        END AS order_time,
        order_time AS order_date,
        (order_time AT TIME ZONE 'UTC')::DATE AS order_day,
        year(order_day)::INT AS year
    FROM order_texts
),
current_orders AS (
    SELECT * FROM order_rows WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq_no DESC) = 1
),
customer_rows AS (
    SELECT *, string_split(email, '@')[2] AS domains, first_name || ' ' || last_name AS full_name
    FROM raw_customers
),
current_customers AS (
    SELECT * FROM customer_rows WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq_no DESC) = 1
),
product_changes AS (
    SELECT * FROM raw_products
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND changed_at IS NOT NULL
),
product_versions AS (
    SELECT * FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY seq_no DESC) = 1
),
current_products AS (
    SELECT * FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, seq_no DESC) = 1
),
extract_rows AS (
    SELECT * FROM product_snapshots WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_at, product_id ORDER BY seq_no DESC) = 1
),
extracts AS (
    SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS extract_no
    FROM (SELECT DISTINCT snapshot_at FROM product_snapshots)
),
order_facts AS (
    SELECT o.*, c.dim_customer_key, p.product_id AS dim_product_key
    FROM current_orders o
    LEFT JOIN (
        SELECT customer_id, min(dim_customer_key) AS dim_customer_key
        FROM prior_dim_customers GROUP BY customer_id
    ) c ON c.customer_id = o.customer_id
    LEFT JOIN (SELECT DISTINCT product_id FROM prior_dim_products) p ON p.product_id = o.product_id
),
stored_facts AS (
    SELECT *, year(order_date AT TIME ZONE 'UTC')::INT AS year FROM prior_fact_orders
),
outlet_records AS (
    SELECT *,
        CASE WHEN json_valid(payload) AND starts_with(ltrim(payload), '{') THEN payload::JSON END
            AS record
    FROM drifting_orders
),
outlet_fields AS (
    SELECT DISTINCT seq_no, loaded_at, f.key AS name, f.type AS kind, f.value ->> '$' AS written
    FROM outlet_records, json_each(record) f
),
outlet_misfits AS (
    SELECT seq_no, string_agg(name, ',' ORDER BY name) AS names FROM outlet_fields
    WHERE kind <> 'NULL' AND NOT CASE
        WHEN name IN ('order_id', 'customer_id', 'product_id', 'order_date') THEN kind = 'VARCHAR'
        WHEN name = 'quantity' THEN kind LIKE '%BIGINT' AND try_cast(written AS INT) IS NOT NULL
        ELSE name = 'total_amount' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    END
    GROUP BY seq_no
)
