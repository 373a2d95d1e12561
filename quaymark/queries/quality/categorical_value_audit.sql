SELECT audit_name, raw_value, if(audit_name = 'market_region', order_region, NULL) AS raw_region,
       count(*) AS row_count
FROM orders_raw UNPIVOT INCLUDE NULLS (raw_value FOR audit_name IN (
    delivery_status, shipping_mode, order_status, customer_segment, market AS market_region))
GROUP BY ALL
