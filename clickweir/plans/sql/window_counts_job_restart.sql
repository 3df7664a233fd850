-- uses: decoded
SELECT user_id, decoded.product_id, product_name, action, window_start, window_end,
       count(DISTINCT event_timestamp) AS count
FROM decoded LEFT JOIN products USING (product_id)
WHERE event_timestamp IS NOT NULL
  AND (broker_ts < TIMESTAMP '2025-03-31 01:05:00' OR coalesce(event_timestamp > (
      SELECT date_trunc('milliseconds', max(event_timestamp)) - INTERVAL 10 MINUTES
      FROM decoded
      WHERE broker_ts < TIMESTAMP '2025-03-31 01:05:00'), true))
GROUP BY ALL
