SELECT day AS full_date, sum(net_sales)::DECIMAL(22, 2) AS day_sales,
       (sum(day_sales) OVER (PARTITION BY year(day), month(day) ORDER BY day))::DECIMAL(22, 2)
           AS sales_mtd,
       (sum(day_sales) OVER (PARTITION BY year(day) ORDER BY day))::DECIMAL(22, 2) AS sales_ytd
FROM {{calendar_days}} LEFT JOIN {{star_lines}} ON order_date = day
GROUP BY day
