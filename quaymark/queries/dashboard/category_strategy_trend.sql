WITH lines AS (FROM {{star_lines}}), months AS (
    SELECT categories.category_name, calendar.year, calendar.month_num,
           coalesce(sum(order_quantity) FILTER (kept)
               / nullif(count(DISTINCT order_date) FILTER (kept), 0), 0) AS velocity,
           sum(net_sales)::DECIMAL(22, 2) AS total_sales, count(DISTINCT one_order) AS total_orders,
           if(total_sales <> 0, sum(profit_per_order) / total_sales, 0) AS profit_margin,
           if(sum(order_quantity) <> 0, sum(profit_per_order) / sum(order_quantity), 0)
               AS profit_per_unit,
           if(total_orders > 0, total_sales / total_orders, 0) AS avg_order_value
    FROM (SELECT DISTINCT category_name FROM lines) categories
    CROSS JOIN (SELECT DISTINCT year, month_num FROM {{calendar_days}}) calendar
    LEFT JOIN lines ON lines.category_name IS NOT DISTINCT FROM categories.category_name
        AND lines.year = calendar.year AND lines.month_num = calendar.month_num
    GROUP BY categories.category_name, calendar.year, calendar.month_num
)
SELECT now.*, now.profit_margin - prior.profit_margin AS margin_change,
       now.avg_order_value - prior.avg_order_value AS order_value_change
FROM months now
LEFT JOIN months prior ON prior.category_name IS NOT DISTINCT FROM now.category_name
    AND prior.year = now.year - 1 AND prior.month_num = now.month_num
    AND prior.total_orders > 0 AND now.total_orders > 0
