SELECT order_id, count(*) AS total_order_items,
       count(*) FILTER (is_return_or_cancellation) AS return_count,
       sum(net_sales)::DECIMAL(22, 2) AS total_sales, max(shipping_delay_days) AS max_delay_days,
       ['otif', 'late', 'incomplete', 'late_and_incomplete'][
           1 + if(max_delay_days > 0, 1, 0) + if(return_count > 0, 2, 0)] AS outcome
FROM fact_order_items
GROUP BY order_id
