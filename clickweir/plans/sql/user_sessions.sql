-- uses: archived_events
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       sum(events)::BIGINT AS event_count, sum(bought)::BIGINT AS purchases
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
    FROM (
        SELECT user_id, event_timestamp, count(*) AS events,
               count(*) FILTER (action = 'purchase') AS bought,
               event_timestamp - INTERVAL 30 MINUTES
                   > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
                   AS opens
        FROM archived_events
        GROUP BY user_id, event_timestamp
    )
)
GROUP BY user_id, visit
