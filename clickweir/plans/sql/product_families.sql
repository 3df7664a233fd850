-- uses: archived_events, product_moves
WITH RECURSIVE links AS (
    SELECT product_id, first(destination ORDER BY moves DESC, destination) AS destination
    FROM product_moves
    GROUP BY product_id
),
neighbours (product_id, other) AS (
    SELECT product_id, destination FROM links UNION SELECT destination, product_id FROM links
),
reached (origin, product_id) AS (
    SELECT product_id, product_id FROM archived_events WHERE action = 'view'
    UNION
    SELECT origin, other FROM reached JOIN neighbours USING (product_id) WHERE origin < other
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
