SELECT name AS column_name, value AS raw_value, count(*) AS row_count
FROM (UNPIVOT orders_raw ON order_date, shipping_date, sales, product_price, order_item_quantity)
WHERE NOT if(name LIKE '%date', regexp_matches(value, '^[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}'),
             regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?'))
GROUP BY ALL
