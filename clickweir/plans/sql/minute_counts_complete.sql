-- uses: customer_events
SELECT minute, count(*) AS count FROM customer_events GROUP BY minute
