-- uses: decoded
SELECT batch_no, CASE WHEN batch_no <= 3 THEN 1 ELSE 2 END AS run_no,
       count(*) FILTER (user_id <> 1) AS row_count
FROM decoded
GROUP BY batch_no
