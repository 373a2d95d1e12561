-- The well-formed amounts of every bronze row, as whole numbers of ten-billionths.
SELECT (try_cast(regexp_extract(COLUMNS(*), '^-?[0-9]+(\.[0-9]+)?$')
           AS DECIMAL(27, 10)) * 10000000000)::HUGEINT,
       regexp_full_match(quantity, '[0-9]+') AS is_plain_quantity
FROM (SELECT sales, order_item_total AS total, order_item_product_price AS price,
             order_item_quantity AS quantity, order_item_discount AS discount,
             order_item_discount_rate AS rate FROM orders_raw)
