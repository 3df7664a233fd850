-- uses: decoded
SELECT partition_no, msg_offset, user_id, product_id, action, event_timestamp,
       CASE WHEN broker_ts >= TIMESTAMP '2025-03-31 01:00:00' THEN channel END AS channel,
       CASE WHEN broker_ts >= TIMESTAMP '2025-03-31 01:00:00' THEN quantity END AS quantity
FROM decoded
