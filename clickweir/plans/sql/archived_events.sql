SELECT DISTINCT user_id, product_id, action, event_timestamp, event_timestamp::DATE AS day
FROM event_log
WHERE user_id <> 1 AND product_id IS NOT NULL AND action IS NOT NULL AND event_timestamp IS NOT NULL
