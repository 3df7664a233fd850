-- Every row that was ever merged into the result table, with its version.
SELECT 0::BIGINT AS version, NULL::BIGINT AS batch_id, user_id, product_id,
       max(product_name) AS product_name, action, window_start,
       max(window_end) AS window_end, max(count) AS count
FROM window_counts
GROUP BY user_id, product_id, action, window_start
UNION ALL BY NAME
SELECT DISTINCT dense_rank() OVER (ORDER BY batch_id) AS version, *
FROM count_updates
