SELECT sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       sum(profit_per_order)::DECIMAL(22, 2) AS total_profit,
       sum(order_quantity)::BIGINT AS total_units_sold, count(*) AS total_order_items,
       count(DISTINCT one_order) AS total_orders, count(DISTINCT one_customer) AS total_customers,
       (SELECT count(DISTINCT [order_country]) FROM dim_geography) AS total_countries,
       (SELECT count(DISTINCT [market]) FROM dim_geography) AS total_markets,
       (SELECT count(DISTINCT [department_id]) FROM dim_product) AS total_departments,
       (SELECT count(DISTINCT [category_id]) FROM dim_product) AS active_categories,
       avg(days_shipping_actual) AS avg_lead_time_days,
       avg(shipping_delay_days) AS avg_shipping_delay_days,
       avg(discount_rate) AS avg_discount,
       if(total_sales <> 0, total_profit / total_sales, 0) AS profit_margin,
       if(total_units_sold <> 0, total_sales / total_units_sold, 0) AS avg_revenue_per_unit,
       count(*) FILTER (kept AND is_late_delivery) AS late_order_items,
       coalesce(avg(is_late_delivery::INT) FILTER (kept), 0) AS late_delivery_rate,
       1 - late_delivery_rate AS on_time_delivery_rate,
       count(*) FILTER (NOT kept) AS return_count, coalesce(avg((NOT kept)::INT), 0) AS return_rate,
       total_orders - count(DISTINCT one_order) FILTER (fails) AS otif_orders,
       if(total_orders > 0, otif_orders / total_orders, 0) AS otif_rate
FROM {{star_lines}}
