-- The product dimension without its surrogate key.
SELECT COLUMNS('^(product|category|department)_')
FROM {{silver_build}}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_price NULLS LAST,
    order_item_id) = 1
