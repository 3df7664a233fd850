-- uses: judged_events
SELECT user_id, judged_events.product_id, product_name, action, window_start, window_end,
       count(DISTINCT event_timestamp) AS count
FROM judged_events LEFT JOIN products USING (product_id)
WHERE on_time
GROUP BY ALL
