SELECT market, order_region, order_country, customer_segment,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items, sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       sum(profit_per_order)::DECIMAL(22, 2) AS total_profit,
       (round(100 * sum(days_shipping_actual) / count(days_shipping_actual)) / 100)::DECIMAL(12, 2)
           AS avg_lead_time_days,
       (round(10000 * sum(is_late_delivery::INT) / count(*)) / 100)::DECIMAL(5, 2)
           AS late_delivery_rate
FROM {{star_lines}}
WHERE kept AND has_place AND has_customer
GROUP BY ALL
