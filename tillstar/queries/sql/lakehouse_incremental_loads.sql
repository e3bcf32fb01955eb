WITH runs AS (
    SELECT loaded_at AS run FROM raw_orders
    UNION SELECT loaded_at FROM raw_customers
    UNION SELECT loaded_at FROM raw_products
),
facts AS (
    SELECT run, total_amount, coalesce(arrived_at <= run, false) AS has_customer
    FROM runs
    JOIN raw_orders ON loaded_at <= run AND order_id IS NOT NULL
    LEFT JOIN (SELECT customer_id, min(loaded_at) AS arrived_at FROM raw_customers GROUP BY ALL)
        USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY run, order_id ORDER BY seq_no DESC) = 1
)
SELECT run AS loaded_at,
    (SELECT count(*) FROM raw_orders o WHERE o.loaded_at <= run) AS bronze_orders,
    (SELECT count(DISTINCT customer_id) FROM raw_customers c WHERE c.loaded_at <= run) AS customers,
    (SELECT count(DISTINCT (product_id, changed_at)) FROM product_changes p WHERE p.loaded_at <= run)
        AS product_versions,
    count(has_customer) AS fact_rows,
    round(coalesce(fsum(total_amount), 0), 2) AS revenue,
    count(*) FILTER (NOT has_customer) AS without_customer
FROM runs LEFT JOIN facts USING (run)
GROUP BY run
