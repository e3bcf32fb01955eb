SELECT ['both', 'region', 'category', 'total'][grouping(region_name, category) + 1] AS grain,
    region_name, category, count(*) AS order_count,
    round(coalesce(fsum(total_amount), 0), 2) AS revenue
FROM current_orders
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products USING (product_id)
LEFT JOIN (SELECT region_id, min(region_name) AS region_name FROM raw_regions GROUP BY region_id)
    USING (region_id)
GROUP BY CUBE (region_name, category)
