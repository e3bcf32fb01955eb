WITH states AS (
    SELECT l.customer_id, l.loaded_at,
        arg_max(struct_pack(full_name, email, domains, city, region_id), seq_no) AS state
    FROM (SELECT DISTINCT customer_id, loaded_at FROM raw_customers) l
    JOIN customer_rows r ON r.customer_id = l.customer_id AND r.loaded_at <= l.loaded_at
    GROUP BY ALL
),
new_states AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT customer_id, state.*, loaded_at AS known_from,
    lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS known_until
FROM new_states
