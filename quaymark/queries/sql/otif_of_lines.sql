-- The monthly OTIF figures of a table named "judged".
SELECT year, month_num, count(DISTINCT one_order) AS total_orders,
       total_orders - count(DISTINCT one_order) FILTER (fails) AS otif_orders,
       (round(10000 * otif_orders / total_orders) / 100)::DECIMAL(5, 2) AS otif_rate_pct
FROM judged
GROUP BY year, month_num
