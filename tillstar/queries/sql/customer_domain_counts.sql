SELECT domains, count(customer_id) AS total_customers
FROM customer_rows
GROUP BY domains
ORDER BY total_customers DESC
