-- uses: judged_events
SELECT user_id, product_id, action, event_timestamp, min(batch_no) AS batch_no
FROM judged_events
WHERE on_time
GROUP BY ALL
