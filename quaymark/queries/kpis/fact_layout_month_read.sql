SELECT order_date_key, geography_key, count(*) AS total_order_items,
       count(*) FILTER (is_late_delivery) AS late_order_items,
       sum(net_sales)::DECIMAL(22, 2) AS total_sales
FROM {{star_lines}}
WHERE kept AND order_date_key BETWEEN 20170301 AND 20170331
GROUP BY ALL
