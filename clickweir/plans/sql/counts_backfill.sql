SELECT user_id, product_id, product_name, action, window_start,
       window_start + INTERVAL 10 MINUTES AS window_end,
       count(DISTINCT event_timestamp) AS count
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTES, event_timestamp) AS window_start FROM event_log)
LEFT JOIN products USING (product_id)
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
