SELECT * EXCLUDE (sent_day)
FROM {{cleaned_feed}}
WHERE order_item_id IS NOT NULL AND order_date IS NOT NULL AND shipping_date IS NOT NULL
QUALIFY feed_id = max(feed_id) OVER (PARTITION BY order_item_id)
