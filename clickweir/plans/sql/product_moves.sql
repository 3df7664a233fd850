-- uses: archived_events
SELECT product_id, destination, count(*) AS moves
FROM (
    SELECT product_id, lead(product_id) OVER visit AS destination
    FROM archived_events
    WHERE action = 'view'
    WINDOW visit AS (PARTITION BY user_id ORDER BY event_timestamp, product_id)
    QUALIFY lead(event_timestamp) OVER visit <= event_timestamp + INTERVAL 30 MINUTES
)
WHERE product_id <> destination
GROUP BY ALL
