WITH lines AS (
    SELECT *, kept AND has_place AND has_mode AS by_mode, kept AND has_place
               AND has_customer AS by_customer
    FROM {{star_lines}} WHERE year IS NOT NULL
), months AS (
    SELECT year, month_num,
           [coalesce(10000 * sum(is_late_delivery::INT) FILTER (kept) / count(*) FILTER (kept), 0),
            10000 * sum(is_late_delivery::INT) FILTER (by_mode) / count(*) FILTER (by_mode)]
               AS late_delivery_rate,
           [if(sum(net_sales) <> 0, 1000000 * sum(profit_per_order) / (100 * sum(net_sales)), 0),
            1000000 * sum(profit_per_order) FILTER (by_mode) / nullif(100 * sum(net_sales)
                FILTER (by_mode), 0)]
               AS profit_margin,
           repeat([10000 - 10000 * count(DISTINCT one_order)
               FILTER (fails) / count(DISTINCT one_order)], 2)
               AS otif_rate,
           [100 * sum(days_shipping_actual) / count(days_shipping_actual),
            100 * sum(days_shipping_actual) FILTER (by_customer) / count(days_shipping_actual)
                FILTER (by_customer)]
               AS avg_lead_time
    FROM lines GROUP BY ALL
)
SELECT year, month_num, name AS metric, (round(value[1]) / 100)::DECIMAL(22, 2) AS measure_value,
       (round(value[2]) / 100)::DECIMAL(22, 2) AS view_value,
       measure_value IS NOT DISTINCT FROM view_value AS agrees
FROM (UNPIVOT months ON COLUMNS(* EXCLUDE (year, month_num)))
