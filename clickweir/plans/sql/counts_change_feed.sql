-- uses: count_versions
SELECT version, user_id, product_id, action, window_start,
       if(lag(count) OVER same_key IS NULL, 'insert', 'update') AS change_type,
       lag(count) OVER same_key AS old_count, count AS new_count
FROM count_versions
WINDOW same_key AS (PARTITION BY user_id, product_id, action, window_start ORDER BY version)
QUALIFY old_count IS DISTINCT FROM new_count
