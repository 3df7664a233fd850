-- uses: customer_events
SELECT unnest(CASE action WHEN 'PURCHASE' THEN ['events', 'purchases', 'counts']
                          ELSE ['events', 'counts'] END) AS sink,
       action, messages
FROM (SELECT action, count(*) AS messages FROM customer_events GROUP BY action)
