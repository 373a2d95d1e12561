SELECT DISTINCT ON (year) year, order_region AS weakest_region,
       count(DISTINCT one_order) AS total_orders,
       total_orders - count(DISTINCT one_order) FILTER (fails) AS otif_orders,
       otif_orders / total_orders AS otif_rate
FROM {{star_lines}}
WHERE year IS NOT NULL
GROUP BY year, order_region
ORDER BY otif_rate, order_region NULLS LAST
