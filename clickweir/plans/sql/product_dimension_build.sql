SELECT product_id, coalesce(product_name, 'Product ' || product_id) AS product_name, true AS listed
FROM products
UNION
SELECT product_id, 'Product ' || product_id, false
FROM event_log ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
