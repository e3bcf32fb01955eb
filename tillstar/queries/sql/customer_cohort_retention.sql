WITH dated AS (
    SELECT customer_id, order_day,
        date_trunc('month', min(order_day) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM current_orders WHERE customer_id IS NOT NULL AND order_day IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_day)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
