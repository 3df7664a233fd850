-- uses: archived_events
WITH counts AS (
    SELECT action, floor(epoch(event_timestamp) / 600)::BIGINT AS slot, count(*) AS events
    FROM archived_events
    GROUP BY ALL
),
scored AS (
    SELECT action, slot, unnest(range(37)) AS back
    FROM (SELECT DISTINCT action, slot + unnest(range(37)) AS slot FROM counts)
    WHERE slot <= (SELECT max(slot) FROM counts)
)
SELECT s.action, make_timestamp(s.slot * 600000000) AS window_start,
       max(coalesce(events, 0)) FILTER (back = 0) AS count,
       avg(coalesce(events, 0)) FILTER (back > 0) AS baseline_mean,
       stddev_pop(coalesce(events, 0)) FILTER (back > 0) AS baseline_stddev,
       (count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM scored s LEFT JOIN counts c ON c.action = s.action AND c.slot = s.slot - back
GROUP BY s.action, s.slot
