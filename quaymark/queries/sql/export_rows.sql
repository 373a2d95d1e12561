-- The archived data records that have every field, as raw rows.
SELECT record_id, file_name,
       fields[1] AS payment_type, fields[2] AS days_for_shipping_real,
       fields[3] AS days_for_shipment_scheduled, fields[4] AS benefit_per_order,
       fields[5] AS sales_per_customer, fields[6] AS delivery_status,
       fields[7] AS late_delivery_risk, fields[8] AS category_id, fields[9] AS category_name,
       fields[10] AS customer_city, fields[11] AS customer_country, fields[12] AS customer_email,
       fields[13] AS customer_fname, fields[14] AS customer_id, fields[15] AS customer_lname,
       fields[16] AS customer_password, fields[17] AS customer_segment,
       fields[18] AS customer_state, fields[19] AS customer_street, fields[20] AS customer_zipcode,
       fields[21] AS department_id, fields[22] AS department_name, fields[23] AS latitude,
       fields[24] AS longitude, fields[25] AS market, fields[26] AS order_city,
       fields[27] AS order_country, fields[28] AS order_customer_id, fields[29] AS order_date,
       fields[30] AS order_id, fields[31] AS order_item_cardprod_id,
       fields[32] AS order_item_discount, fields[33] AS order_item_discount_rate,
       fields[34] AS order_item_id, fields[35] AS order_item_product_price,
       fields[36] AS order_item_profit_ratio, fields[37] AS order_item_quantity,
       fields[38] AS sales, fields[39] AS order_item_total, fields[40] AS order_profit_per_order,
       fields[41] AS order_region, fields[42] AS order_state, fields[43] AS order_status,
       fields[44] AS order_zipcode, fields[45] AS product_card_id,
       fields[46] AS product_category_id, fields[47] AS product_description,
       fields[48] AS product_image, fields[49] AS product_name, fields[50] AS product_price,
       fields[51] AS product_status, fields[52] AS shipping_date, fields[53] AS shipping_mode
FROM {{export_fields}}
WHERE record_no <> 1 AND len(fields) = 53
