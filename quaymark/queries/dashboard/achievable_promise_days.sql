WITH lines AS (
    SELECT shipping_mode, order_region, is_late_delivery, days_shipping_actual AS days,
           cume_dist() OVER (PARTITION BY shipping_mode, order_region ORDER BY days) AS share
    FROM {{star_lines}}
    WHERE kept AND days IS NOT NULL
)
SELECT shipping_mode, order_region, count(*) AS kept_items,
       avg(is_late_delivery::INT) AS late_delivery_rate,
       min(days) FILTER (share >= 0.85) AS achievable_days,
       min(share) FILTER (share >= 0.85) AS share_within_days
FROM lines
GROUP BY ALL
