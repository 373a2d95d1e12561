WITH months AS (
    SELECT days.year, days.month_num, sum(net_sales)::DECIMAL(22, 2) AS sales,
           nullif(count(DISTINCT one_order), 0) AS orders
    FROM {{calendar_days}} days LEFT JOIN {{star_lines}} ON order_date = day GROUP BY ALL
)
SELECT now.year, now.month_num, now.sales AS total_sales, past.sales AS sales_py,
       if(past.sales <> 0, coalesce(now.sales, 0) / past.sales - 1, 0) AS sales_yoy_growth,
       now.orders AS total_orders, past.orders AS orders_py,
       if(past.orders <> 0, coalesce(now.orders, 0) / past.orders - 1, 0) AS orders_yoy_growth
FROM months now LEFT JOIN months past ON past.year = now.year - 1 AND past.month_num = now.month_num
