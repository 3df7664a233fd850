-- uses: decoded
SELECT max(batch_no) FILTER (batch_no <= 2) AS version,
       count(*) FILTER (user_id <> 1 AND batch_no <= 2) AS row_count,
       count(*) FILTER (user_id <> 1) AS latest_row_count
FROM decoded
