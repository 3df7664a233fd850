SELECT *, dense_rank() OVER (ORDER BY received_at::DATE) - 1 AS version,
       if(received_at < TIMESTAMP '2025-03-17', 1, 2) AS run_no
FROM event_log
