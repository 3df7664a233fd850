SELECT CASE grouping(day, action, product_id)
           WHEN 0 THEN 'product' WHEN 1 THEN 'action' WHEN 3 THEN 'day' ELSE 'all'
       END AS grain,
       day, action, product_id, sum(count)::BIGINT AS event_count,
       count(DISTINCT user_id) AS user_count
FROM (
    SELECT user_id, product_id, action, window_start::DATE AS day, max(count) AS count
    FROM window_counts
    WHERE user_id <> 1
    GROUP BY user_id, product_id, action, window_start
)
GROUP BY ROLLUP (day, action, product_id)
HAVING count(*) > 0
