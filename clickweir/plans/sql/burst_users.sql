-- uses: sliding_events
SELECT user_id, window_start, window_end, count(*) AS event_count,
       count(DISTINCT product_id) AS product_count
FROM sliding_events
GROUP BY ALL
HAVING count(*) >= 20
