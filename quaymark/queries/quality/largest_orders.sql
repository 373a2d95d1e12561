SELECT order_id, count(order_item_id) AS line_items
FROM (SELECT DISTINCT order_id, order_item_id FROM orders_raw)
GROUP BY ALL ORDER BY line_items DESC, order_id NULLS LAST LIMIT 10
