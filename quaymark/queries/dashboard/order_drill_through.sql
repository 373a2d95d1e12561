SELECT order_id, min(order_date) AS order_date, max(shipping_date) AS shipping_date,
       count(*) AS total_order_items, sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       sum(profit_per_order)::DECIMAL(22, 2) AS total_profit,
       count(*) FILTER (is_return_or_cancellation) AS return_count,
       count(*) FILTER (is_late_delivery AND NOT is_return_or_cancellation) AS late_order_items
FROM {{bi_flat_export}}
WHERE year(order_date) = 2017 AND market = 'Veldmark' AND customer_segment = 'Corporate'
GROUP BY order_id
