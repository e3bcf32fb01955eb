SELECT order_id, seq_no, year, total_amount,
    dense_rank() OVER by_amount::INT AS flag,
    rank() OVER by_amount::INT AS rank_flag,
    row_number() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST, seq_no DESC)::INT
        AS row_flag
FROM order_rows
WINDOW by_amount AS (PARTITION BY year ORDER BY total_amount DESC NULLS LAST)
