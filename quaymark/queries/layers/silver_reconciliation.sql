SELECT count(*) AS bronze_rows, count(*) - count(order_item_id) AS no_id_rows,
       count(order_item_id) - count(DISTINCT order_item_id) AS duplicate_rows,
       count(*) FILTER (is_chosen AND NOT is_dated) AS excluded_rows,
       count(*) FILTER (is_chosen AND is_dated) AS silver_rows,
       count(*) FILTER (is_chosen AND is_dated
           AND (order_id IS NULL OR customer_id IS NULL OR net_sales IS NULL))
           AS critical_null_rows
FROM (SELECT *, order_date - shipping_date IS NOT NULL AS is_dated FROM {{cleaned_bronze}})
