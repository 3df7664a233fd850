SELECT *, rank() OVER (ORDER BY count DESC) AS count_rank
FROM window_counts
WHERE user_id <> 1
ORDER BY count DESC
