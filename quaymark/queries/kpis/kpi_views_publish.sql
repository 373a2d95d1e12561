SELECT * FROM (VALUES
    ('fact_order_items', 'TABLE', (SELECT count(*) FROM fact_order_items)),
    ('dim_customer', 'TABLE', (SELECT count(*) FROM dim_customer)),
    ('dim_product', 'TABLE', (SELECT count(*) FROM dim_product)),
    ('dim_geography', 'TABLE', (SELECT count(*) FROM dim_geography)),
    ('dim_shipping_mode', 'TABLE', (SELECT count(*) FROM dim_shipping_mode)),
    ('dim_date', 'TABLE', (SELECT count(*) FROM {{calendar_days}})),
    ('vw_delivery_performance', 'VIEW', (SELECT count(*) FROM {{delivery_performance}})),
    ('vw_otif', 'VIEW', (SELECT count(*) FROM {{otif_monthly}})),
    ('vw_shipping_cost_efficiency', 'VIEW', (SELECT count(*) FROM {{shipping_cost_efficiency}})),
    ('vw_product_velocity', 'VIEW', (SELECT count(*) FROM {{product_velocity}})),
    ('vw_regional_performance', 'VIEW', (SELECT count(*) FROM {{regional_performance}})),
    ('vw_powerbi_export', 'VIEW', (SELECT count(*) FROM {{bi_flat_export}}))
) objects(object_name, object_type, row_count)
