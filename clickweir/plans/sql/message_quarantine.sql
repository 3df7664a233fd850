-- uses: decoded
SELECT partition_no, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'malformed'
            WHEN coalesce(user_id, 0) < 1 THEN 'bad_user_id'
            WHEN coalesce(product_id, 0) < 1 THEN 'bad_product_id'
            WHEN coalesce(action, '') NOT IN ('view', 'add_to_cart', 'purchase') THEN 'bad_action'
            WHEN event_timestamp IS NULL THEN 'bad_event_time'
       END AS reason,
       octet_length(msg_value)::INTEGER AS value_bytes
FROM decoded
WHERE reason IS NOT NULL
