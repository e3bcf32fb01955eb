WITH texts AS (
    SELECT seq_no,
        max(written) FILTER (name = 'order_id' AND kind = 'VARCHAR') AS order_id,
        trim(max(written) FILTER (name = 'quantity'), ' ') AS units,
        trim(max(written) FILTER (name = 'total_amount'), ' ') AS amount,
        bool_or(name = 'total_amount' AND kind = 'DOUBLE') AS amount_is_number
    FROM outlet_fields GROUP BY seq_no
)
SELECT seq_no, order_id,
    CASE WHEN regexp_full_match(units, '-?\d+') THEN try_cast(units AS INT) END AS quantity,
    CASE WHEN amount_is_number OR regexp_full_match(amount, '-?\d+(\.\d+)?')
        THEN amount::DOUBLE END AS total_amount,
    (units IS NOT NULL AND quantity IS NULL)::INT
        + (amount IS NOT NULL AND total_amount IS NULL)::INT AS failed_hints
FROM drifting_orders LEFT JOIN texts USING (seq_no)
