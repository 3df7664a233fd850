-- uses: customer_events
SELECT batch_no, minute,
       (sum(count(*)) OVER (PARTITION BY minute ORDER BY batch_no))::BIGINT AS count
FROM customer_events
GROUP BY batch_no, minute
