-- uses: event_transform_feed
SELECT event_transform_feed.*, product_name
FROM event_transform_feed LEFT JOIN products USING (product_id)
