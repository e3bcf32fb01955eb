WITH tracked AS (
    SELECT l.loaded_at, f.name AS field_name,
        list(DISTINCT kind) FILTER (kind <> 'NULL') AS kinds
    FROM (SELECT DISTINCT loaded_at FROM drifting_orders) l
    JOIN (SELECT DISTINCT loaded_at, name, kind FROM outlet_fields) f ON f.loaded_at <= l.loaded_at
    GROUP BY ALL
),
typed AS (
    SELECT loaded_at, field_name,
        CASE
            WHEN list_has_all(['BIGINT', 'UBIGINT'], kinds) THEN 'long'
            WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds) THEN 'double'
            WHEN kinds = ['BOOLEAN'] THEN 'boolean'
            ELSE 'string'
        END AS data_type
    FROM tracked
)
SELECT *,
    CASE data_type = lag(data_type) OVER (PARTITION BY field_name ORDER BY loaded_at)
        WHEN true THEN 'same' WHEN false THEN 'retyped' ELSE 'added'
    END AS status
FROM typed
