-- Every fact line with its attributes. Dates outside the calendar and unmatched members are null.
SELECT fact_order_items.*, ordered.day AS order_date, shipped.day AS shipping_date,
       ordered.year, ordered.month_num, customer_id, customer_segment, customer_country,
       product_id, category_name, department_name, market, order_region, order_country,
       shipping_mode,
       dim_customer.customer_key IS NOT NULL AS has_customer,
       dim_product.product_key IS NOT NULL AS has_product,
       dim_geography.geography_key IS NOT NULL AS has_place,
       dim_shipping_mode.shipping_mode_key IS NOT NULL AS has_mode,
       NOT is_return_or_cancellation AS kept,
       is_return_or_cancellation OR coalesce(shipping_delay_days, 0) > 0 AS fails,
       [order_id] AS one_order, [fact_order_items.customer_key] AS one_customer
FROM fact_order_items
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_geography USING (geography_key)
LEFT JOIN dim_shipping_mode USING (shipping_mode_key)
LEFT JOIN {{calendar_days}} ordered ON ordered.date_key = order_date_key
LEFT JOIN {{calendar_days}} shipped ON shipped.date_key = shipping_date_key
