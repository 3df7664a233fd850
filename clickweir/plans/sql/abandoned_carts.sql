-- uses: streamed_events
SELECT user_id, c.product_id, event_timestamp AS cart_time, product_name
FROM streamed_events c LEFT JOIN products USING (product_id)
WHERE action = 'add_to_cart'
  AND event_timestamp < (SELECT max(event_timestamp) - INTERVAL 40 MINUTES FROM streamed_events)
  AND NOT EXISTS (
      SELECT 1
      FROM streamed_events p
      WHERE p.action = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
        AND p.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL 30 MINUTES)
