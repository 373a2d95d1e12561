WITH orders_raw AS MATERIALIZED (FROM {{bronze_load}})
SELECT fact.*, customer_segment, customer_city, product_name, product_price
FROM {{gold_build}} fact
LEFT JOIN {{customer_members}} customers USING (customer_id)
LEFT JOIN {{product_members}} products USING (product_id)
