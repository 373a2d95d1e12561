WITH winners AS (FROM {{stream_silver_upsert}}), merged AS (
    SELECT *, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
           strftime(shipping_date, '%Y%m%d')::INT AS shipping_date_key,
           if(order_item_id IN (SELECT order_item_id FROM fact_order_items), 'updated', 'inserted')
               AS merge_action
    FROM winners
    UNION ALL BY NAME
    SELECT *, 'untouched' AS merge_action
    FROM {{star_lines}} ANTI JOIN winners USING (order_item_id)
)
SELECT order_item_id, merge_action, order_id, customer_id, product_id, shipping_mode,
       order_date_key,
       shipping_date_key, net_sales, order_quantity, shipping_delay_days, is_late_delivery,
       is_return_or_cancellation, order_status
FROM merged
