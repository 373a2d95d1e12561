SELECT year, month_num, monthname(min(order_date)) AS month_name, market, order_region,
       shipping_mode,
       count(*) AS total_order_items, count(*) FILTER (is_late_delivery) AS total_late_orders,
       (round(10000 * total_late_orders / count(*)) / 100)::DECIMAL(5, 2) AS late_delivery_rate_pct,
       (round(10000 - 10000 * total_late_orders / count(*)) / 100)::DECIMAL(5, 2)
           AS on_time_delivery_rate,
       (round(100 * sum(shipping_delay_days) / count(shipping_delay_days)) / 100)::DECIMAL(12, 2)
           AS avg_shipping_delay_days
FROM {{star_lines}}
WHERE kept AND has_place AND has_mode AND year IS NOT NULL
GROUP BY year, month_num, market, order_region, shipping_mode
