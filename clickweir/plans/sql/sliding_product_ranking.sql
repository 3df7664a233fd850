-- uses: customer_events
SELECT product_id, action, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
       count(*) AS count,
       rank() OVER (ORDER BY count(*) DESC, product_id DESC NULLS LAST) AS ranking
FROM (
    SELECT product_id, action,
           time_bucket(INTERVAL 5 MINUTES, event_timestamp) - to_minutes(unnest([0, 5]))
               AS window_start
    FROM customer_events
    WHERE event_timestamp IS NOT NULL
)
GROUP BY product_id, action, window_start
