SELECT order_item_id, order_id, order_date, shipping_date, customer_segment, customer_country,
       category_name, department_name, market, order_region, order_country, shipping_mode,
       net_sales, order_quantity, profit_per_order, discount_amount, COLUMNS('days|^is_|_status$')
FROM {{star_lines}}
WHERE has_customer AND has_product AND has_place AND has_mode
  AND order_date IS NOT NULL AND shipping_date IS NOT NULL
