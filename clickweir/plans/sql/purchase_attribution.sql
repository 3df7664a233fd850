-- uses: archived_events
SELECT p.user_id, p.product_id, p.event_timestamp AS purchase_time, count(v.user_id) AS views,
       min(v.event_timestamp) AS first_view, max(v.event_timestamp) AS last_view
FROM archived_events p
LEFT JOIN archived_events v
       ON v.action = 'view' AND v.user_id = p.user_id AND v.product_id = p.product_id
      AND v.event_timestamp BETWEEN p.event_timestamp - INTERVAL 168 HOURS AND p.event_timestamp
WHERE p.action = 'purchase'
GROUP BY ALL
