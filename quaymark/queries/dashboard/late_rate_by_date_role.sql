WITH lines AS (FROM {{star_lines}} WHERE kept), ordered AS (
    SELECT days.year, days.month_num, count(kept) AS ordered_items,
           count(*) FILTER (is_late_delivery) AS ordered_late_items,
           coalesce(avg(is_late_delivery::INT), 0) AS late_rate_by_order_date
    FROM {{calendar_days}} days LEFT JOIN lines ON order_date = day GROUP BY ALL
), shipped AS (
    SELECT days.year, days.month_num, count(kept) AS shipped_items,
           count(*) FILTER (is_late_delivery) AS shipped_late_items,
           coalesce(avg(is_late_delivery::INT), 0) AS late_rate_by_shipping_date
    FROM {{calendar_days}} days LEFT JOIN lines ON shipping_date = day GROUP BY ALL
)
SELECT * FROM ordered JOIN shipped USING (year, month_num)
