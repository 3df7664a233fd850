-- uses: decoded
SELECT partition_no, msg_offset, broker_ts, user_id, product_id, action, event_timestamp
FROM decoded
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER (broker_ts < TIMESTAMP '2025-03-31 01:00:00')
                 OVER (PARTITION BY partition_no),
    true)
