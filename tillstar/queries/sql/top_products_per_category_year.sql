SELECT year, category,
    row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id)::INT AS place,
    product_id, product_name, order_count, revenue
FROM (
    SELECT year, category, product_id, product_name, count(*) AS order_count,
        round(coalesce(fsum(total_amount), 0), 2) AS revenue
    FROM current_orders JOIN current_products USING (product_id)
    WHERE year IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
