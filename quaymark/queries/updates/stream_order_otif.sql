WITH current_lines AS (
    FROM {{cleaned_feed}} WHERE order_item_id IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY order_item_id)
)
SELECT order_id, count(*) AS total_order_items, count(*) - count(shipping_date) AS unshipped_items,
       count(*) FILTER (shipping_delay_days > 0) AS late_items,
       count(*) FILTER (is_return_or_cancellation) AS return_count,
       if(late_items + return_count > 0, 'failed', if(unshipped_items > 0, 'open', 'otif'))
           AS otif_state
FROM current_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
