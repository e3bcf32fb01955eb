WITH states AS (
    SELECT l.customer_id, l.loaded_at, arg_max([r.full_name, r.email, r.city], r.seq_no) AS state
    FROM (SELECT DISTINCT customer_id, loaded_at FROM raw_customers) l
    JOIN customer_rows r ON r.customer_id = l.customer_id AND r.loaded_at <= l.loaded_at
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS prior FROM states
)
SELECT customer_id, loaded_at, ['full_name', 'email', 'city'][n] AS attribute,
    prior[n] AS old_value, state[n] AS new_value
FROM steps, range(1, 4) positions(n)
WHERE prior IS NOT NULL AND prior[n] IS DISTINCT FROM state[n]
