-- uses: decoded
SELECT user_id, decoded.product_id, product_name, action, window_start, window_end,
       count(DISTINCT event_timestamp) AS count
FROM decoded LEFT JOIN products USING (product_id)
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
