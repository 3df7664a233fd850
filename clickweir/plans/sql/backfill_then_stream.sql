-- uses: decoded
SELECT user_id, product_id, product_name, action,
       time_bucket(INTERVAL 10 MINUTES, event_timestamp) AS window_start,
       time_bucket(INTERVAL 10 MINUTES, event_timestamp) + INTERVAL 10 MINUTES AS window_end,
       count(*) AS count
FROM (
    SELECT user_id, product_id, action, event_timestamp FROM event_log
    UNION
    SELECT user_id, product_id, action, event_timestamp FROM decoded
)
LEFT JOIN products USING (product_id)
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
