SELECT received_at::DATE AS day, limit_minutes, count(*) AS records,
       count(*) FILTER (event_timestamp <= front - to_minutes(limit_minutes)) AS late_records,
       late_records / records AS late_share
FROM (
    SELECT *, unnest([5, 10, 30, 60]) AS limit_minutes,
           max(event_timestamp) OVER (
               ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS front
    FROM (SELECT DISTINCT * FROM event_log WHERE event_timestamp IS NOT NULL)
)
GROUP BY day, limit_minutes
