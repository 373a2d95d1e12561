WITH views AS (
    SELECT 'vw_delivery_performance' AS view_name, year, month_num, market, order_region,
           shipping_mode, total_order_items AS volume, late_delivery_rate_pct AS kpi_value
    FROM {{delivery_performance}}
    UNION ALL BY NAME
    SELECT 'vw_otif' AS view_name, year, month_num, total_orders AS volume,
           otif_rate_pct AS kpi_value
    FROM {{otif_monthly}}
    UNION ALL BY NAME
    SELECT 'vw_shipping_cost_efficiency' AS view_name, year, month_num, market, shipping_mode,
           total_order_items AS volume, profit_margin_pct AS kpi_value
    FROM {{shipping_cost_efficiency}}
    UNION ALL BY NAME
    SELECT 'vw_product_velocity' AS view_name, year, month_num, category_name, department_name,
           category_rank_by_sales, total_units_sold AS volume,
           sales_velocity_unit_per_day AS kpi_value
    FROM {{product_velocity}}
)
SELECT * EXCLUDE (year, month_num) REPLACE (kpi_value::DECIMAL(22, 2) AS kpi_value)
FROM views
WHERE year = 2017 AND month_num = 3
