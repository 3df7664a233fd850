-- uses: archived_events
WITH viewed AS (
    SELECT user_id, product_id, min(event_timestamp) AS view_time
    FROM archived_events
    WHERE action = 'view'
    GROUP BY ALL
),
carted AS (
    SELECT user_id, product_id, min(event_timestamp) AS cart_time
    FROM archived_events JOIN viewed USING (user_id, product_id)
    WHERE action = 'add_to_cart' AND event_timestamp >= view_time
    GROUP BY ALL
),
bought AS (
    SELECT user_id, product_id, min(event_timestamp) AS purchase_time
    FROM archived_events JOIN carted USING (user_id, product_id)
    WHERE action = 'purchase' AND event_timestamp >= cart_time
    GROUP BY ALL
)
SELECT product_id, product_name, count(*) AS viewers, count(cart_time) AS carters,
       count(purchase_time) AS buyers, buyers / viewers AS conversion
FROM viewed
LEFT JOIN carted USING (user_id, product_id)
LEFT JOIN bought USING (user_id, product_id)
LEFT JOIN products USING (product_id)
GROUP BY product_id, product_name
