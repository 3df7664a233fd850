-- uses: archived_events
SELECT *,
       make_timestamp((floor(epoch(event_timestamp) / 300)::BIGINT - back) * 300000000)
           AS window_start,
       window_start + INTERVAL 10 MINUTES AS window_end
FROM (SELECT *, unnest([0, 1]) AS back FROM archived_events)
