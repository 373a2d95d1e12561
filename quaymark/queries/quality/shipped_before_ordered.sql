SELECT raw.order_item_id, raw.order_id, raw.order_date, raw.shipping_date,
       (typed.order_date - typed.shipping_date)::INT AS days_early
FROM {{cleaned_bronze}} typed
WHERE days_early > 0
