SELECT dim_customer_key, dim_product_key, year,
    count(*) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    round(coalesce(fsum(total_amount), 0), 2) AS revenue,
    revenue / nullif(count(total_amount), 0) AS average_amount
FROM order_facts
GROUP BY dim_customer_key, dim_product_key, year
