SELECT year, month_num, shipping_mode, market, count(*) AS total_order_items,
       sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       sum(profit_per_order)::DECIMAL(22, 2) AS total_profit,
       (round(1000000 * total_profit / nullif(100 * total_sales, 0)) / 100)::DECIMAL(22, 2)
           AS profit_margin_pct,
       (round(10000 * sum(discount_rate) / count(discount_rate)) / 100)::DECIMAL(12, 2)
           AS avg_discount_rate,
       (round(100 * total_sales / nullif(sum(order_quantity), 0)) / 100)::DECIMAL(22, 2)
           AS avg_revenue_per_unit
FROM {{star_lines}}
WHERE kept AND has_place AND has_mode AND year IS NOT NULL
GROUP BY year, month_num, shipping_mode, market
