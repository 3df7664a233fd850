-- uses: decoded
SELECT batch_no,
       count(*) FILTER (user_id <> 1 AND upper(action) = 'VIEW') AS views,
       count(*) FILTER (user_id <> 1 AND upper(action) = 'ADD_TO_CART') AS carts,
       count(*) FILTER (user_id <> 1 AND upper(action) = 'PURCHASE') AS purchases,
       count(*) FILTER (user_id <> 1) AS total
FROM decoded
GROUP BY batch_no
