-- Quantities may have up to two decimals.
WITH numbers AS (
    SELECT order_item_id, order_id,
           try_cast(regexp_extract(COLUMNS('^order_item_(total|product_price|quantity|discount)$'),
                                   '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(24, 10))
    FROM orders_raw
)
SELECT order_item_id, order_id, round(order_item_total, 2)::DECIMAL(22, 2) AS reported_total,
       round(order_item_product_price * order_item_quantity::DECIMAL(14, 2) - order_item_discount,
           2)
           ::DECIMAL(22, 2) AS recomputed_total,
       (reported_total - recomputed_total)::DECIMAL(22, 2) AS gap
FROM numbers
WHERE gap <> 0
  AND greatest(abs(order_item_product_price), abs(order_item_quantity), abs(order_item_discount))
      < 10000000000
