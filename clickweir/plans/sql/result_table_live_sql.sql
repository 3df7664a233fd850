-- uses: count_versions, window_counts_job
WITH merged AS (
    SELECT user_id, product_id, first(product_name ORDER BY version) AS product_name, action,
           window_start, first(window_end ORDER BY version) AS window_end,
           last(count ORDER BY version) AS count
    FROM (
        SELECT * FROM count_versions WHERE version = 0
        UNION ALL BY NAME
        SELECT 1 AS version, * FROM window_counts_job
    )
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY question ORDER BY count DESC) AS count_rank
FROM (
    SELECT 'lookup' AS question, * FROM merged
    WHERE user_id = 18 AND product_id = 44 AND action = 'view'
    UNION ALL
    SELECT 'leaderboard', * FROM merged WHERE user_id <> 1
)
