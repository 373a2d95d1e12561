SELECT order_region, shipping_mode, count(*) AS total_order_items,
       count(*) FILTER (is_late_delivery) AS total_late_orders,
       (round(10000 * total_late_orders / count(*)) / 100)::DECIMAL(5, 2) AS late_delivery_rate_pct
FROM {{star_lines}}
WHERE kept AND has_place AND shipping_mode IN ('First Class', 'Second Class')
GROUP BY order_region, shipping_mode
