-- uses: decoded
SELECT product_id, upper(action) AS action, window_start, window_end, count(*) AS count,
       rank() OVER (ORDER BY count(*) DESC) AS ranking
FROM decoded
JOIN (
    SELECT batch_no,
           max(max(event_timestamp) FILTER (user_id <> 1)) OVER (
               ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) - INTERVAL 5 MINUTES AS cutoff
    FROM decoded
    GROUP BY batch_no
) USING (batch_no)
WHERE user_id <> 1 AND event_timestamp IS NOT NULL AND coalesce(window_end > cutoff, true)
GROUP BY 1, 2, 3, 4
