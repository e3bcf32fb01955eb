SELECT unnest(coalesce(sent, stored)) FROM (
    SELECT struct_pack(
        order_id, order_date, year, quantity, total_amount, dim_customer_key, dim_product_key, seq_no
    ) AS stored
    FROM stored_facts
) FULL JOIN (
    SELECT struct_pack(
        order_id, order_date, year, quantity, total_amount, dim_customer_key, dim_product_key, seq_no
    ) AS sent
    FROM order_facts
) ON stored.order_id = sent.order_id
    AND stored.dim_customer_key IS NOT DISTINCT FROM sent.dim_customer_key
    AND stored.dim_product_key IS NOT DISTINCT FROM sent.dim_product_key
