-- uses: count_versions
SELECT user_id, product_id, first(product_name ORDER BY version) AS product_name, action,
       window_start, first(window_end ORDER BY version) AS window_end,
       last(count ORDER BY version) FILTER (version <= 2) AS count,
       last(count ORDER BY version) AS latest_count
FROM count_versions
GROUP BY ALL
HAVING min(version) <= 2
