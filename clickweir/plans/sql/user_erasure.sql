-- uses: count_versions
SELECT table_name, action, count(*) FILTER (user_id IN (1, 18)) AS erased_rows,
       count(*) - erased_rows AS remaining_rows,
       count(DISTINCT user_id) FILTER (user_id NOT IN (1, 18)) AS remaining_users
FROM (
    SELECT 'events' AS table_name, user_id, action FROM event_log
    UNION ALL
    SELECT 'counts', user_id, action FROM count_versions WHERE version = 0
)
GROUP BY table_name, action
