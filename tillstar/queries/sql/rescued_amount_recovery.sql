SELECT order_id,
    CASE WHEN json_type(content, '$.total_amount') = 'VARCHAR' THEN content ->> '$.total_amount' END
        AS rescued_text,
    CASE WHEN regexp_full_match(rescued_text, ' *-?\d+(\.\d+)? *') THEN rescued_text::DOUBLE END
        AS recovered_amount,
    CASE WHEN recovered_amount IS NOT NULL THEN 'recovered'
        WHEN rescued_text IS NOT NULL THEN 'unreadable' ELSE 'absent' END AS outcome
FROM (SELECT *, try_cast(_rescued_data AS JSON) AS content FROM current_orders)
WHERE total_amount IS NULL
