SELECT grouping(order_region) = 1 AS is_total, order_region,
       coalesce(avg(late) FILTER (shipping_mode = 'Standard Class'), 0) AS standard_class,
       coalesce(avg(late) FILTER (shipping_mode = 'Second Class'), 0) AS second_class,
       coalesce(avg(late) FILTER (shipping_mode = 'First Class'), 0) AS first_class,
       coalesce(avg(late) FILTER (shipping_mode = 'Same Day'), 0) AS same_day,
       coalesce(avg(late), 0) AS all_modes
FROM (SELECT *, is_late_delivery::INT AS late FROM {{star_lines}} WHERE kept)
GROUP BY ROLLUP (order_region)
