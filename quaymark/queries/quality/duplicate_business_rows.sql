SELECT order_item_id, order_id, customer_id, order_date, sales, count(*) AS occurrence_count
FROM orders_raw GROUP BY ALL HAVING occurrence_count > 1
