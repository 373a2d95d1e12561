-- The customer dimension without its surrogate key.
SELECT COLUMNS('^customer_')
FROM {{silver_build}}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC,
    order_item_id DESC) = 1
