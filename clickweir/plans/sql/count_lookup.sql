SELECT *, rank() OVER (ORDER BY count DESC) AS count_rank
FROM window_counts
WHERE user_id = 18 AND product_id = 44 AND action = 'view'
ORDER BY count DESC
