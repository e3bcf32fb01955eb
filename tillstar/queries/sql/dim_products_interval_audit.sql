SELECT product_id, count(*) AS version_count,
    count(*) FILTER (__end_at IS NULL) AS open_rows,
    count(*) FILTER (__end_at <= __start_at) AS empty_rows,
    count(*) FILTER (__end_at < next_start) AS gap_count,
    count(next_start) FILTER (__end_at IS NULL OR __end_at > next_start) AS overlap_count
FROM (
    SELECT *,
        lead(__start_at) OVER (PARTITION BY product_id ORDER BY __start_at, seq_no) AS next_start
    FROM (SELECT DISTINCT * FROM prior_dim_products)
)
GROUP BY product_id
HAVING open_rows <> 1 OR empty_rows > 0 OR gap_count > 0 OR overlap_count > 0
