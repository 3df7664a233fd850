-- uses: customer_events
SELECT partition_no, msg_offset, user_id, product_id, action, event_timestamp, minute, second,
       batch_no AS version
FROM customer_events
