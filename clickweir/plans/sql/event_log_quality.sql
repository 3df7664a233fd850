SELECT received_at::DATE AS day, sum(copies)::BIGINT AS stored_rows, count(*) AS records,
       count(*) FILTER (arrival > 1) AS resent,
       count(*) FILTER (user_id IS NULL OR product_id IS NULL OR action IS NULL
                        OR event_timestamp IS NULL) AS incomplete,
       count(*) FILTER (action NOT IN ('view', 'add_to_cart', 'purchase')) AS odd_action,
       count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
           AS unlisted_product
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id, action, event_timestamp
                                 ORDER BY received_at, record_id) AS arrival
    FROM (SELECT *, count(*) AS copies FROM event_log GROUP BY ALL)
)
GROUP BY day
