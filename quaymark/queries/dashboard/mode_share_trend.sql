WITH lines AS (
    SELECT *, quarter(order_date)::INT AS quarter FROM {{star_lines}} WHERE year IS NOT NULL
), quarters AS (
    SELECT year, quarter, count(DISTINCT one_order) AS all_orders FROM lines GROUP BY ALL
)
SELECT year, quarter, shipping_mode, count(DISTINCT one_order) AS total_orders,
       total_orders / all_orders AS order_share,
       sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       if(total_sales <> 0, sum(profit_per_order) / total_sales, 0) AS profit_margin,
       avg(discount_rate) AS avg_discount, avg(shipping_delay_days) AS avg_shipping_delay_days,
       coalesce(avg(is_late_delivery::INT) FILTER (kept), 0) AS late_delivery_rate,
       1 - count(DISTINCT one_order) FILTER (fails) / total_orders AS otif_rate
FROM lines
JOIN quarters USING (year, quarter)
GROUP BY year, quarter, shipping_mode, all_orders
