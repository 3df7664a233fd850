-- uses: customer_events
SELECT user_id,
       count(*) FILTER (action = 'VIEW') AS views,
       count(*) FILTER (action = 'ADD_TO_CART') AS carts,
       count(*) FILTER (action = 'PURCHASE') AS purchases,
       count(*) AS total,
       min(event_timestamp) AS first_event,
       max(event_timestamp) AS last_event
FROM customer_events
GROUP BY user_id
