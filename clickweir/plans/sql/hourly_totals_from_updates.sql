-- uses: merge_count_updates
SELECT date_trunc('hour', window_start) AS hour_start, action,
       count(*) AS key_count, sum(count)::BIGINT AS event_count
FROM merge_count_updates
GROUP BY ALL
