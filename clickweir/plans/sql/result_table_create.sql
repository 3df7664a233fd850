SELECT action, count(*) AS stored_rows, count(product_name) AS named_rows,
       sum(count)::BIGINT AS event_count,
       min(window_start) AS first_start, max(window_end) AS last_end
FROM window_counts
GROUP BY action
