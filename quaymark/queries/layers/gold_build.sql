SELECT order_item_id, order_id, customer_id, product_id,
       if(order_city || order_state || order_country || order_region || market IS NULL,
          NULL, COLUMNS('^(order_(city|state|country|region)|market)$')),
       shipping_mode, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       strftime(shipping_date, '%Y%m%d')::INT AS shipping_date_key,
       COLUMNS('_sales$|^discount_|_quantity$|^profit_|days|^is_|_status$')
FROM {{silver_build}}
