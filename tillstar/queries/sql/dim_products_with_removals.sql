WITH instants AS (
    SELECT product_id, instant, bool_or(removes) AS removes FROM (
        SELECT product_id, changed_at AS instant, false AS removes FROM product_versions
        UNION ALL
        SELECT product_id, removed_at, true FROM product_removals WHERE removed_at IS NOT NULL
    )
    GROUP BY ALL
),
ended AS (
    SELECT *, lead(instant) OVER timeline AS __end_at, lead(removes) OVER timeline AS then_removed
    FROM instants
    WINDOW timeline AS (PARTITION BY product_id ORDER BY instant)
)
SELECT v.product_id, product_name, category, brand, price, changed_at AS __start_at, __end_at,
    CASE then_removed WHEN true THEN 'removal' WHEN false THEN 'change' END AS closed_by
FROM product_versions v JOIN ended e ON e.product_id = v.product_id AND e.instant = v.changed_at
WHERE NOT removes
