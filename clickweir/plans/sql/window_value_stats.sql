SELECT event_type, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
       count(*) AS event_count, count(finite) AS value_count, sum(finite) AS value_sum,
       avg(finite) AS value_mean, min(finite) AS value_min, max(finite) AS value_max
FROM (
    SELECT event_type, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start,
           CASE WHEN isfinite(value) THEN value END AS finite
    FROM events
    WHERE ts IS NOT NULL
)
GROUP BY ALL
