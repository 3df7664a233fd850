-- uses: streamed_events
SELECT user_id, product_id, v.event_timestamp AS view_time, p.event_timestamp AS purchase_time
FROM streamed_events v JOIN streamed_events p USING (user_id, product_id)
WHERE v.action = 'view' AND p.action = 'purchase'
  AND p.event_timestamp BETWEEN v.event_timestamp AND v.event_timestamp + INTERVAL 30 MINUTES
