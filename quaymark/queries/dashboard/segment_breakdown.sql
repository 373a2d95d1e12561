WITH lines AS (FROM {{star_lines}})
SELECT customer_segment, count(DISTINCT one_customer) AS total_customers,
       total_customers / (SELECT count(DISTINCT one_customer) FROM lines) AS segment_share,
       count(DISTINCT one_order) AS total_orders, sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       coalesce(avg(is_late_delivery::INT) FILTER (kept), 0) AS late_delivery_rate
FROM lines
GROUP BY customer_segment
