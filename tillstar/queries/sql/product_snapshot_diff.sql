WITH listed AS (
    SELECT extract_no, product_id, struct_pack(product_name, category, brand, price) AS item
    FROM extract_rows JOIN extracts USING (snapshot_at)
)
SELECT snapshot_at,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN item IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    product_id, unnest(coalesce(item, earlier))
FROM listed
FULL JOIN (SELECT extract_no + 1 AS extract_no, product_id, item AS earlier FROM listed)
    USING (extract_no, product_id)
JOIN extracts USING (extract_no)
WHERE item IS DISTINCT FROM earlier
