-- uses: sliding_events
SELECT window_start, window_end, action,
       (row_number() OVER (PARTITION BY window_start, action
                           ORDER BY count DESC, product_id DESC))::INTEGER AS place,
       product_id, product_name, count
FROM (
    SELECT window_start, window_end, action, product_id, count(*) AS count
    FROM sliding_events
    GROUP BY ALL
)
LEFT JOIN products USING (product_id)
QUALIFY place <= 5
