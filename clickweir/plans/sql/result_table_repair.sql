SELECT user_id, product_id, products.product_name, action, window_start,
       max(window_end) AS window_end, max(count) AS count, count(*) AS stored_rows
FROM window_counts LEFT JOIN products USING (product_id)
GROUP BY ALL
