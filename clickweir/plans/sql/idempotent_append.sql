-- uses: decoded
SELECT partition_no, msg_offset, batch_no, user_id, product_id, action, event_timestamp
FROM decoded
