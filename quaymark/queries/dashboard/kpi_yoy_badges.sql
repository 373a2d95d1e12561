WITH years AS (
    SELECT year, avg(discount_rate) AS avg_discount,
           avg(shipping_delay_days) AS avg_shipping_delay_days,
           sum(profit_per_order)::DOUBLE AS total_profit,
           sum(order_quantity)::DOUBLE AS total_units_sold,
           if(sum(net_sales) <> 0, total_profit / sum(net_sales), 0) AS profit_margin,
           if(total_units_sold <> 0, sum(net_sales) / total_units_sold, 0) AS avg_revenue_per_unit,
           coalesce(avg(is_late_delivery::INT) FILTER (kept), 0) AS late_delivery_rate,
           1 - late_delivery_rate AS on_time_delivery_rate, avg((NOT kept)::INT) AS return_rate,
           1 - count(DISTINCT one_order) FILTER (fails) / count(DISTINCT one_order) AS otif_rate
    FROM {{star_lines}} WHERE year IS NOT NULL GROUP BY year
), cards AS (
    FROM years UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(* EXCLUDE (year))))
)
SELECT now.year, now.metric, now.figure AS current_value, past.figure AS prior_value,
       if(past.figure <> 0, coalesce(now.figure, 0) / past.figure - 1, 0) AS yoy_growth
FROM cards now LEFT JOIN cards past ON past.year = now.year - 1 AND past.metric = now.metric
