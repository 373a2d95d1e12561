SELECT * EXCLUDE (raw, is_chosen)
FROM {{cleaned_bronze}}
WHERE is_chosen AND order_date IS NOT NULL AND shipping_date IS NOT NULL
