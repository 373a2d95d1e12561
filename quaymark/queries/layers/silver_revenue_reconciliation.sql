WITH amounts AS (
    SELECT date_trunc('month', order_date)::DATE AS month,
           sum(net_sales) AS bronze_sales,
           sum(net_sales) FILTER (order_item_id IS NULL) AS no_id_sales,
           sum(net_sales) FILTER (order_item_id IS NOT NULL AND NOT is_chosen) AS duplicate_sales,
           sum(net_sales) FILTER (is_chosen AND order_date - shipping_date IS NULL)
               AS excluded_sales,
           sum(net_sales) FILTER (is_chosen AND order_date - shipping_date IS NOT NULL)
               AS silver_sales
    FROM {{cleaned_bronze}}
    GROUP BY ALL
)
SELECT month, coalesce(COLUMNS('_sales$'), 0)::DECIMAL(22, 2) FROM amounts
