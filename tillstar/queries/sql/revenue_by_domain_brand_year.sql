SELECT domains, brand, year, count(*) AS order_count,
    round(coalesce(fsum(total_amount), 0), 2) AS revenue
FROM current_orders
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products USING (product_id)
GROUP BY ALL
