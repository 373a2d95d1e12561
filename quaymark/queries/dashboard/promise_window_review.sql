SELECT shipping_mode, extra_days, count(*) FILTER (kept) AS kept_items,
       count(*) FILTER (kept AND shipping_delay_days > extra_days) AS late_items,
       if(kept_items > 0, late_items / kept_items, 0) AS late_delivery_rate,
       count(DISTINCT one_order) AS total_orders,
       1 - count(DISTINCT one_order) FILTER (NOT kept
           OR shipping_delay_days > extra_days) / total_orders
           AS otif_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS extra_days FROM {{star_lines}})
GROUP BY shipping_mode, extra_days
