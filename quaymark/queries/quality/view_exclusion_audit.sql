WITH lines AS (
    SELECT net_sales, count(*) OVER () AS all_lines, [
        if(NOT kept, 'returned', NULL),
        if(order_date IS NULL, 'no_order_date', NULL),
        if(shipping_date IS NULL, 'no_shipping_date', NULL),
        if(NOT has_customer, 'no_customer', NULL),
        if(NOT has_product, 'no_product', NULL),
        if(NOT has_place, 'no_geography', NULL),
        if(NOT has_mode, 'no_shipping_mode', NULL)] AS faults
    FROM {{star_lines}}
), views(view_name, reasons) AS (VALUES
    ('vw_delivery_performance', ['returned', 'no_order_date', 'no_geography', 'no_shipping_mode']),
    ('vw_otif', ['no_order_date']),
    ('vw_shipping_cost_efficiency',
        ['returned', 'no_order_date', 'no_geography', 'no_shipping_mode']),
    ('vw_product_velocity', ['returned', 'no_order_date', 'no_product']),
    ('vw_regional_performance', ['returned', 'no_customer', 'no_geography']),
    ('vw_powerbi_export', ['no_order_date', 'no_shipping_date', 'no_customer', 'no_product',
        'no_geography', 'no_shipping_mode'])
)
SELECT view_name,
       coalesce([reason FOR reason IN reasons IF list_contains(faults, reason)][1], 'included')
           AS outcome,
       count(*) AS total_order_items, sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       count(*) / max(all_lines) AS item_share
FROM lines, views
GROUP BY ALL
