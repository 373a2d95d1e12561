SELECT count(*) AS silver_rows, count(*) AS fact_rows,
       sum(net_sales)::DECIMAL(22, 2) AS silver_net_sales,
       sum(net_sales)::DECIMAL(22, 2) AS fact_net_sales,
       count(*) - count(customer_id) AS null_customer_keys,
       count(*) - count(product_id) AS null_product_keys,
       count(*) - count(market) AS null_geography_keys,
       count(*) - count(shipping_mode) AS null_shipping_mode_keys,
       count(*) - count(order_date_key) AS null_order_date_keys
FROM {{gold_build}}
