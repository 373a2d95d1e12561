SELECT category_name, department_name, year, month_num, count(DISTINCT order_date) AS active_days,
       sum(order_quantity)::BIGINT AS total_units_sold,
       (round(100 * total_units_sold / active_days) / 100)::DECIMAL(22, 2)
           AS sales_velocity_unit_per_day,
       sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       (rank() OVER (PARTITION BY year, month_num ORDER BY total_sales DESC NULLS FIRST))::INT
           AS category_rank_by_sales
FROM {{star_lines}}
WHERE kept AND has_product AND year IS NOT NULL
GROUP BY category_name, department_name, year, month_num
