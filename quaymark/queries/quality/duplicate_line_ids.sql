SELECT order_item_id, count(*) AS occurrence_count FROM orders_raw
GROUP BY ALL HAVING occurrence_count > 1
