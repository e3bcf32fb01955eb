WITH sent AS (
    SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE - order_day AS age
    FROM order_rows WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, loaded_at ORDER BY seq_no DESC) = 1
),
compared AS (
    SELECT *,
        (SELECT max(e.seq_no) FROM raw_orders e
            WHERE e.order_id = sent.order_id AND e.loaded_at < sent.loaded_at) AS earlier
    FROM sent
)
SELECT loaded_at,
    count(*) FILTER (earlier IS NULL) AS new_orders,
    count(*) FILTER (earlier <= seq_no) AS updated_orders,
    count(*) FILTER (earlier > seq_no) AS stale_orders,
    median(age) AS median_age_days, max(age)::INT AS max_age_days
FROM compared
GROUP BY loaded_at
