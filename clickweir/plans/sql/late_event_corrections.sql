-- uses: judged_events
SELECT user_id, product_id, action, window_start, window_end,
       count(DISTINCT event_timestamp) FILTER (on_time) AS live_count,
       count(DISTINCT event_timestamp) AS full_count
FROM judged_events
GROUP BY ALL
HAVING live_count <> full_count
