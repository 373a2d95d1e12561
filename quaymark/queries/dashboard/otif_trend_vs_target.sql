SELECT period_type, date_trunc(period_type, order_date)::DATE AS period_start,
       count(DISTINCT one_order) AS total_orders,
       total_orders - count(DISTINCT one_order) FILTER (fails) AS otif_orders,
       otif_orders / total_orders AS otif_rate, 0.85::DOUBLE AS target_rate,
       otif_rate - target_rate AS gap_to_target,
       100 * otif_orders >= 85 * total_orders AS meets_target
FROM (SELECT *, unnest(['year', 'quarter', 'month']) AS period_type FROM {{star_lines}}
    WHERE year IS NOT NULL)
GROUP BY period_type, period_start
