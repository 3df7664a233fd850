-- uses: decoded
SELECT * REPLACE (upper(action) AS action),
       minute(event_timestamp)::INTEGER AS minute,
       second(event_timestamp)::INTEGER AS second
FROM decoded
WHERE user_id <> 1
