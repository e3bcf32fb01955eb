-- Adding 0 turns an amount of -0.0 into 0.0, so that equal amounts have equal text.
WITH states AS (
    SELECT l.order_id, l.loaded_at,
        arg_max(
            [customer_id, product_id, order_date::TEXT, quantity::TEXT, (total_amount + 0)::TEXT],
            seq_no
        ) AS state
    FROM (SELECT DISTINCT order_id, loaded_at FROM raw_orders) l
    JOIN order_rows r ON r.order_id = l.order_id AND r.loaded_at <= l.loaded_at
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(state) OVER (PARTITION BY order_id ORDER BY loaded_at) AS prior FROM states
)
SELECT loaded_at,
    ['customer_id', 'product_id', 'order_date', 'quantity', 'total_amount'][n] AS attribute,
    count(*) AS corrected_orders,
    count(*) FILTER (prior[n] IS NULL) AS filled_in,
    count(*) FILTER (state[n] IS NULL) AS emptied
FROM steps, range(1, 6) positions(n)
WHERE prior IS NOT NULL AND prior[n] IS DISTINCT FROM state[n]
GROUP BY ALL
