SELECT year, category_name, count(*) AS total_order_items,
       count(*) FILTER (NOT kept) AS return_count,
       avg((NOT kept)::INT) AS return_rate,
       count(*) FILTER (NOT kept AND order_status = 'CANCELED') AS canceled_items,
       count(*) FILTER (NOT kept AND order_status = 'SUSPECTED_FRAUD') AS fraud_items,
       count(*) FILTER (NOT kept AND coalesce(order_status, '') NOT
           IN ('CANCELED', 'SUSPECTED_FRAUD'))
           AS refunded_items
FROM {{star_lines}}
WHERE year IS NOT NULL
GROUP BY ALL
