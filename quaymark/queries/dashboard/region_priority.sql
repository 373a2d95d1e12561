WITH regions AS (
    SELECT order_region, count(DISTINCT one_order) AS total_orders,
           coalesce(avg(is_late_delivery::INT) FILTER (kept), 0) AS late_delivery_rate,
           coalesce(total_orders * sum(is_late_delivery::INT) FILTER (kept) / count(*)
               FILTER (kept), 0) AS impact,
           total_orders >= avg(total_orders) OVER () AS is_high_volume
    FROM {{star_lines}} GROUP BY order_region
)
SELECT *, if(is_high_volume, rank() OVER (ORDER BY is_high_volume DESC, impact DESC), NULL)::INT
           AS priority_rank
FROM regions
