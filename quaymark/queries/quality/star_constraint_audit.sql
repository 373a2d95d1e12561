WITH counts AS (
    SELECT count(*) - count(DISTINCT order_item_id) AS "fact_order_items order_item_id primary_key",
           count(*) - count(COLUMNS('^(.*_key)$')) AS "fact_order_items \1 null_key",
           count(customer_key) FILTER (NOT has_customer)
               AS "fact_order_items customer_key foreign_key",
           count(product_key) FILTER (NOT has_product)
               AS "fact_order_items product_key foreign_key",
           count(geography_key) FILTER (NOT has_place)
               AS "fact_order_items geography_key foreign_key",
           count(shipping_mode_key) FILTER (NOT has_mode)
               AS "fact_order_items shipping_mode_key foreign_key",
           count(order_date_key) - count(order_date)
               AS "fact_order_items order_date_key foreign_key",
           count(shipping_date_key) - count(shipping_date)
               AS "fact_order_items shipping_date_key foreign_key"
    FROM {{star_lines}}
    UNION ALL BY NAME
    SELECT count(*) - count(DISTINCT customer_key) AS "dim_customer customer_key primary_key",
           count(customer_id) - count(DISTINCT customer_id) AS "dim_customer customer_id unique"
    FROM dim_customer
    UNION ALL BY NAME
    SELECT count(*) - count(DISTINCT product_key) AS "dim_product product_key primary_key",
           count(product_id) - count(DISTINCT product_id) AS "dim_product product_id unique"
    FROM dim_product
    UNION ALL BY NAME
    SELECT count(*) - count(DISTINCT geography_key) AS "dim_geography geography_key primary_key"
    FROM dim_geography
    UNION ALL BY NAME
    SELECT count(*) - count(DISTINCT shipping_mode_key)
               AS "dim_shipping_mode shipping_mode_key primary_key",
           count(shipping_mode) - count(DISTINCT shipping_mode)
               AS "dim_shipping_mode shipping_mode unique"
    FROM dim_shipping_mode
)
SELECT split_part(name, ' ', 1) AS table_name, split_part(name, ' ', 2) AS column_name,
       split_part(name, ' ', 3) AS rule_name, value AS violations
FROM (UNPIVOT counts ON COLUMNS(*))
