SELECT if(is_chosen, 'no_dates', 'no_id') AS reason, raw.order_item_id AS raw_order_item_id,
       raw.order_date AS raw_order_date, raw.shipping_date AS raw_shipping_date,
       order_item_id, order_id, order_date, shipping_date, net_sales
FROM {{cleaned_bronze}}
WHERE order_item_id IS NULL OR is_chosen AND (order_date IS NULL OR shipping_date IS NULL)
