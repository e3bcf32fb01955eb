WITH RECURSIVE used AS (
    SELECT DISTINCT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND regexp_full_match(trim(email, ' '), '[^@]+@[^@]+')
),
spokes AS (
    SELECT customer_id AS one, min(customer_id) OVER (PARTITION BY address) AS other FROM used
),
links AS (
    SELECT one, other FROM spokes UNION SELECT other, one FROM spokes
),
reached AS (
    -- Only an id without a lower neighbour can be the lowest of its cluster.
    SELECT DISTINCT customer_id, customer_id AS origin FROM raw_customers
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT one FROM spokes WHERE other < one)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
