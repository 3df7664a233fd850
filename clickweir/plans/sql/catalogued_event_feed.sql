-- uses: event_transform_feed
SELECT event_transform_feed.* EXCLUDE (minute, second), product_name
FROM event_transform_feed JOIN products USING (product_id)
