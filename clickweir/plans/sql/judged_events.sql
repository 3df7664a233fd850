-- uses: decoded
-- Each message with a time, and whether the ten-minute lateness limit lets it through.
SELECT decoded.*, coalesce(event_timestamp > cutoff, true) AS on_time
FROM decoded
JOIN (
    SELECT batch_no,
           date_trunc('milliseconds', max(max(event_timestamp)) OVER (
               ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           )) - INTERVAL 10 MINUTES AS cutoff
    FROM decoded
    GROUP BY batch_no
) USING (batch_no)
WHERE event_timestamp IS NOT NULL
