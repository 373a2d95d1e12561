SELECT shipping_mode, if(order_date < DATE '2018-07-01', 'before', 'after') AS phase,
       count(DISTINCT one_order) AS total_orders,
       1 - count(DISTINCT one_order) FILTER (fails) / total_orders AS otif_rate,
       coalesce(avg(is_late_delivery::INT) FILTER (kept), 0) AS late_delivery_rate,
       avg(shipping_delay_days) AS avg_shipping_delay_days,
       if(sum(net_sales) <> 0, sum(profit_per_order) / sum(net_sales), 0) AS profit_margin
FROM {{star_lines}}
WHERE order_date - DATE '2018-07-01' BETWEEN -90 AND 89
GROUP BY shipping_mode, phase
