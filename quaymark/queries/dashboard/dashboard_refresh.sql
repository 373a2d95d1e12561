SELECT grouping(year) = 0 AS by_year, grouping(market) = 0 AS by_market,
       grouping(customer_segment) = 0 AS by_segment, grouping(shipping_mode) = 0 AS by_mode,
       year, market, customer_segment, shipping_mode,
       sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       sum(profit_per_order)::DECIMAL(22, 2) AS total_profit,
       count(*) AS total_order_items, count(DISTINCT one_order) AS total_orders,
       count(DISTINCT one_customer) AS total_customers,
       if(total_sales <> 0, total_profit / total_sales, 0) AS profit_margin,
       coalesce(avg(is_late_delivery::INT) FILTER (kept), 0) AS late_delivery_rate,
       1 - count(DISTINCT one_order) FILTER (fails) / total_orders AS otif_rate
FROM (FROM {{star_lines}} WHERE year IS NOT NULL)
GROUP BY CUBE (year, market, customer_segment, shipping_mode)
HAVING count(*) > 0
