WITH orders_raw AS MATERIALIZED (FROM {{bronze_load}})
SELECT * FROM (VALUES
    ('bronze', 'orders_raw', (SELECT count(*) FROM orders_raw)),
    ('bronze', 'data_profiling_log', (SELECT count(*) FROM {{profile_log}})),
    ('silver', 'orders_dedup', (SELECT count(*) FROM {{silver_dedup}})),
    ('silver', 'orders_clean', (SELECT count(*) FROM {{silver_build}})),
    ('silver', 'orders_excluded_no_dates', (SELECT excluded_rows FROM {{silver_reconciliation}})),
    ('gold', 'fact_order_items', (SELECT count(*) FROM {{gold_build}})),
    ('gold', 'dim_customer', (SELECT count(*) FROM {{customer_members}})),
    ('gold', 'dim_product', (SELECT count(*) FROM {{product_members}})),
    ('gold', 'dim_geography', (SELECT count(*) FROM {{geography_members}})),
    ('gold', 'dim_shipping_mode', (SELECT count(*) FROM {{shipping_mode_members}})),
    ('gold', 'dim_date', (SELECT count(*) FROM {{dim_date_build}}))
) tables(layer, table_name, row_count)
