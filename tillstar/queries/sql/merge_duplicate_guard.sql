SELECT * FROM (
    SELECT order_id, count(*) AS source_rows, count(DISTINCT seq_no) AS source_versions
    FROM raw_orders GROUP BY order_id
) JOIN (
    SELECT order_id, count(*) AS target_rows FROM prior_fact_orders GROUP BY order_id
) USING (order_id)
WHERE source_rows > 1
