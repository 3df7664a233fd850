-- uses: archived_events
SELECT first_action, second_action, third_action, count(*) AS occurrences,
       count(DISTINCT user_id) AS user_count
FROM (
    SELECT user_id, action AS first_action,
           lead(action) OVER visit AS second_action, lead(action, 2) OVER visit AS third_action
    FROM archived_events
    WHERE action IN ('view', 'add_to_cart', 'purchase')
    WINDOW visit AS (
        PARTITION BY user_id
        ORDER BY event_timestamp, list_position(['view', 'add_to_cart', 'purchase'], action),
                 product_id)
    QUALIFY lead(event_timestamp) OVER visit <= event_timestamp + INTERVAL 30 MINUTES
        AND lead(event_timestamp, 2) OVER visit
            <= lead(event_timestamp) OVER visit + INTERVAL 30 MINUTES
)
GROUP BY ALL
