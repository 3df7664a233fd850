-- uses: decoded
SELECT user_id, product_id, action, window_start, window_end,
       count(DISTINCT event_timestamp) AS count
FROM decoded
WHERE window_end > (SELECT max(event_timestamp) - INTERVAL 10 MINUTES FROM decoded)
GROUP BY ALL
