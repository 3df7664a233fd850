-- uses: customer_events
SELECT product_id, action, window_start, window_end, count(*) AS count
FROM customer_events
WHERE window_end <= (SELECT max(event_timestamp) - INTERVAL 10 MINUTES FROM customer_events)
GROUP BY ALL
