-- uses: count_versions
SELECT version, batch_id,
       count(*) FILTER (is_new) AS inserted_rows,
       count(*) FILTER (NOT is_new) AS updated_rows,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY version))::BIGINT AS total_rows
FROM (
    SELECT version, batch_id,
           version = min(version) OVER (PARTITION BY user_id, product_id, action, window_start)
               AS is_new
    FROM count_versions
    UNION ALL
    SELECT 0, NULL, NULL
)
GROUP BY version, batch_id
