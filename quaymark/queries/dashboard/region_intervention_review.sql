WITH lines AS (
    SELECT *, order_date >= DATE '2018-07-01' AS after, is_late_delivery::INT AS late
    FROM {{star_lines}}
    WHERE kept AND has_place AND has_customer
      AND order_date - DATE '2018-07-01' BETWEEN -90 AND 89
), paired AS (
    SELECT region.order_region AS region, lines.*,
           region.order_region IS NOT DISTINCT FROM lines.order_region AS own
    FROM (SELECT DISTINCT order_region FROM lines) region, lines
)
SELECT region AS order_region,
       count(DISTINCT order_id) FILTER (own AND NOT after) AS orders_before,
       count(DISTINCT order_id) FILTER (own AND after) AS orders_after,
       avg(late) FILTER (own AND NOT after) AS late_rate_before,
       avg(late) FILTER (own AND after) AS late_rate_after,
       late_rate_after - late_rate_before AS late_rate_change,
       avg(late) FILTER (NOT own AND after)
           - avg(late) FILTER (NOT own AND NOT after) AS others_late_rate_change,
       avg(days_shipping_actual) FILTER (own AND NOT after) AS lead_time_before,
       avg(days_shipping_actual) FILTER (own AND after) AS lead_time_after,
       lead_time_after - lead_time_before AS lead_time_change,
       avg(days_shipping_actual) FILTER (NOT own AND after)
           - avg(days_shipping_actual) FILTER (NOT own AND NOT after) AS others_lead_time_change
FROM paired
GROUP BY region
