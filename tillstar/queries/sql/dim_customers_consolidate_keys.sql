WITH keyed AS (
    SELECT customer_id, dim_customer_key,
        min(dim_customer_key) OVER (PARTITION BY customer_id) AS surviving_key
    FROM prior_dim_customers WHERE customer_id IS NOT NULL
),
ordered AS (
    SELECT customer_id, count(*) AS fact_rows
    FROM prior_fact_orders JOIN keyed USING (dim_customer_key)
    GROUP BY customer_id
)
SELECT customer_id, dim_customer_key AS retired_key, surviving_key,
    coalesce(fact_rows, 0) AS fact_rows
FROM keyed LEFT JOIN ordered USING (customer_id)
WHERE dim_customer_key <> surviving_key
