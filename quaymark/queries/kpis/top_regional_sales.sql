SELECT * FROM {{regional_performance}}
ORDER BY total_sales DESC NULLS FIRST, market, order_region, order_country, customer_segment
LIMIT 20
