-- uses: decoded
SELECT partition_no, msg_offset, user_id, product_id, action, event_time_text, event_timestamp
FROM decoded
