SELECT order_day, count(*) AS order_count, round(coalesce(fsum(total_amount), 0), 2) AS revenue
FROM current_orders
GROUP BY order_day
