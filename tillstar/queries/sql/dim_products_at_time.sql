SELECT as_of, product_id, product_name, category, brand, price, changed_at AS __start_at
FROM (SELECT make_timestamptz(y, 1, 1, 0, 0, 0, 'UTC') AS as_of FROM range(2023, 2026) years(y))
JOIN product_versions ON changed_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, product_id ORDER BY changed_at DESC) = 1
