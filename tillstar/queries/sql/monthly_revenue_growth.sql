WITH sold AS (
    SELECT product_id, date_trunc('month', order_day)::DATE AS month_start,
        round(coalesce(fsum(total_amount), 0), 2) AS revenue
    FROM current_orders
    WHERE product_id IS NOT NULL AND order_day IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    round(
        sum(m.revenue) OVER (PARTITION BY m.product_id, year(m.month_start) ORDER BY m.month_start), 2
    ) AS year_to_date,
    p.revenue AS prior_year_revenue,
    CASE WHEN p.revenue > 0 THEN m.revenue / p.revenue END AS growth_ratio
FROM sold m
LEFT JOIN sold p ON p.product_id = m.product_id AND p.month_start + INTERVAL 1 YEAR = m.month_start
