SELECT CASE grouping(year, month_no) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS grain,
    year, month_no, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
    round(coalesce(fsum(total_amount), 0), 2) AS revenue
FROM (SELECT *, month(order_day)::INT AS month_no FROM current_orders)
GROUP BY ROLLUP (year, month_no)
