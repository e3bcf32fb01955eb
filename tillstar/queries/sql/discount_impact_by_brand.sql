SELECT year, brand, count(*) AS order_count,
    round(fsum(total_amount), 2) AS revenue,
    round(fsum(quantity * price), 2) AS list_value,
    list_value * 0.90::DOUBLE AS discounted_value
FROM current_orders o
ASOF LEFT JOIN product_versions v ON v.product_id = o.product_id AND order_date >= changed_at
WHERE quantity * price * total_amount IS NOT NULL
GROUP BY year, brand
