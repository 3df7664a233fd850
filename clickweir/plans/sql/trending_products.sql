-- uses: archived_events
WITH daily AS (
    SELECT day, product_id, count(DISTINCT user_id) AS viewers
    FROM archived_events
    WHERE action = 'view'
    GROUP BY ALL
)
SELECT day,
       (row_number() OVER (
           PARTITION BY day ORDER BY viewers - previous_viewers DESC, product_id DESC
       ))::INTEGER AS place,
       product_id, product_name, viewers, previous_viewers
FROM (
    SELECT today.*, coalesce(earlier.viewers, 0) AS previous_viewers
    FROM daily today
    LEFT JOIN daily earlier ON earlier.product_id = today.product_id AND earlier.day = today.day - 1
)
LEFT JOIN products USING (product_id)
WHERE viewers > previous_viewers
QUALIFY place <= 10
