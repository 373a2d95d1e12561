WITH lines AS (
    FROM {{star_lines}} WHERE kept AND order_date <= shipping_date
), seen AS (
    SELECT modes.shipping_mode AS mode, day, lines.*, day < shipping_date AS is_open
    FROM (SELECT DISTINCT shipping_mode FROM lines) modes
    CROSS JOIN (SELECT day FROM {{calendar_days}})
    LEFT JOIN lines ON lines.shipping_mode IS NOT DISTINCT FROM modes.shipping_mode
        AND day BETWEEN order_date AND shipping_date
)
SELECT mode AS shipping_mode, day AS full_date,
       count(*) FILTER (day = order_date) AS ordered_items,
       count(*) FILTER (day = shipping_date) AS shipped_items,
       count(*) FILTER (is_open) AS open_items,
       count(DISTINCT one_order) FILTER (is_open) AS open_orders,
       coalesce(sum(net_sales) FILTER (is_open), 0)::DECIMAL(22, 2) AS open_sales,
       count(*) FILTER (is_open AND day - order_date >= days_shipping_scheduled) AS overdue_items
FROM seen
GROUP BY mode, day
