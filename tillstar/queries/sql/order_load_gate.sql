SELECT *, sum(if(published, row_count, 0)) OVER (ORDER BY loaded_at)::BIGINT AS table_rows
FROM (
    SELECT loaded_at, count(*) AS row_count,
        count(*) - count(order_id) AS violations,
        min(seq_no) FILTER (order_id IS NULL) AS first_bad_seq_no,
        violations = 0 AS published
    FROM raw_orders GROUP BY loaded_at
)
